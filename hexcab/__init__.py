"""hexcab: trip analytics on Spark.

Loads daily trip files, drops invalid records, labels each trip with its
daypart and the hexagonal map cells where it starts and ends, and ranks the
most popular pickup areas, drop-off areas and routes.  Every step is a
DataFrame-to-DataFrame operator, so the same code runs on a laptop and on a
cluster.
"""

__version__ = "0.1.0"

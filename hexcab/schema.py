"""Column lists of the trip tables at each stage."""

from __future__ import annotations

# The 21 columns of a source trip record, in source order.
SOURCE_COLUMNS = (
    "trip_id", "vendor_id", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag",
    "rate_code", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
    "dropoff_latitude", "passenger_count", "trip_distance", "fare_amount", "extra",
    "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "total_amount", "payment_type",
    "trip_type",
)

# The 17 columns that the clean table keeps, in order.
CLEAN_COLUMNS = (
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "rate_code",
    "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
    "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "total_amount", "payment_type",
)

# Columns that the enriched table adds to the clean ones.
ENRICHED_EXTRA = ("daypart", "pickup_hexagon", "dropoff_hexagon")

COORDINATE_COLUMNS = ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")

# Columns of the popularity report.
REPORT_COLUMNS = (
    "rank", "most_popular_pickup_hexagons", "pickup_hexagon_popularity",
    "most_popular_dropoff_hexagons", "dropoff_hexagon_popularity",
    "most_popular_routes", "route_popularity",
)

# Charges that add up to a trip's total.
CHARGE_COLUMNS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee")

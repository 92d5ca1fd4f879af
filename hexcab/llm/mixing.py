"""Mix document sources to target weights by weighted fair queueing.

Documents of a source are shuffled by a hash of their id.  Each reading of a
document gets a virtual finish time: the words its source has sent by then,
divided by the source's target.  Sorted by that time, the sources interleave in
proportion to their targets.  The targets add up to the budget, so it is spent
when the time reaches 1, and the mix ends there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import WORD_PATTERN, read_documents, running_total, stored

WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MOST_PASSES = 2
_BUCKET_BITS = 12


def source_targets(sizes: DataFrame, weights=WEIGHTS, budget_share=BUDGET_SHARE, passes=MOST_PASSES) -> DataFrame:
    """(source, source_size, target) from documents with their size.

    Sources in code point order, null last, take ``weights`` in turn.  They
    share ``budget_share`` of all words by weight, but none gets more than
    ``passes`` times what it has; the excess goes to the others by weight.
    """
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    table = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    table = table.withColumn("weight", F.get(cycle, F.pmod(place, F.lit(len(weights)))))
    table = table.withColumns({"most": passes * F.col("source_size"),
                               "budget": budget_share * F.sum("source_size").over(everything)})
    # Sources that reach their limit first have the least room for their weight.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("budget") - F.coalesce(F.sum("most").over(earlier), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    table = table.withColumn("level", left / weight_left)
    full = F.col("most") <= F.col("level") * F.col("weight")
    level = F.max(F.when(~full, F.col("level"))).over(everything)
    return table.select("source", "source_size",
                        F.when(full, F.col("most")).otherwise(level * F.col("weight")).cast("double").alias("target"))


def mix_readings(documents: DataFrame, weights=WEIGHTS, budget_share=BUDGET_SHARE, passes=MOST_PASSES) -> DataFrame:
    """When each document is read, and how many words each reading gives.

    Returns doc_id, size (words), source_size, target (of its source) and
    readings, one for each pass over the source: finish (virtual finish time)
    and taken.  A reading that ends by time 1 is taken whole, the one under way
    at that time in part, later ones not at all.  Missing and blank texts have
    size 0 and give nothing; a missing source is a source of its own.  Repeated
    rows are read as often as they come.
    """
    sizes = documents.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN))
                             .cast("long").alias("size"))
    sizes = stored(sizes.withColumn("shuffled", F.xxhash64("doc_id", F.lit("mix"))), "sizes")
    targets = source_targets(sizes, weights, budget_share, passes)
    targets = targets.withColumnRenamed("source", "_source")
    placed = running_total(sizes.withColumn("part", F.shiftright("shuffled", 64 - _BUCKET_BITS)), "source", "part",
                           [F.col("shuffled"), F.col("doc_id"), F.col("size")], "size", "before")
    rows = placed.join(F.broadcast(targets) if targets.count() < 10_000 else targets,
                       F.col("source").eqNullSafe(F.col("_source")))

    def reading(turn: int) -> Column:
        sent = turn * F.col("source_size") + F.col("before")
        finish = F.when(F.col("target") > 0, (sent + F.col("size")) / F.col("target")).otherwise(F.lit(0.0))
        taken = F.when(finish <= 1, F.col("size")).otherwise(F.greatest(F.lit(0), F.floor("target") - sent))
        return F.struct(finish.alias("finish"), taken.cast("long").alias("taken"))

    return rows.select("doc_id", "size", "source_size", "target", F.array(*map(reading, range(passes))).alias("readings"))


def mix_plan(documents: DataFrame, weights=WEIGHTS, budget_share=BUDGET_SHARE, passes=MOST_PASSES) -> DataFrame:
    """How many words of each document the mix takes, in the order of the first readings.

    Returns doc_id, size, source_size and target as ``mix_readings`` does,
    taken (over all readings) and finish (of the first).
    """
    taken = F.aggregate("readings.taken", F.lit(0).cast("long"), lambda total, words: total + words)
    return (mix_readings(documents, weights, budget_share, passes)
            .select("doc_id", "size", "source_size", "target", taken.alias("taken"), F.col("readings")[0]["finish"].alias("finish"))
            .orderBy("finish", "doc_id"))


def mixed_documents(documents: DataFrame, weights=WEIGHTS, budget_share=BUDGET_SHARE, passes=MOST_PASSES) -> DataFrame:
    """The rows of ``documents`` in the order of the mix, once for each reading.

    All columns are kept.  A document of which the mix needs only a part is
    given whole.  Documents without words are left out.  Rows that repeat a
    doc_id are all read as often as the one that is read most.
    """
    used = F.filter("readings", lambda r: r["taken"] > 0)
    plan = mix_readings(documents, weights, budget_share, passes).select(F.col("doc_id").alias("_id"), used.alias("_used"))
    plan = plan.groupBy("_id").agg(F.max_by("_used", F.size("_used")).alias("_used"))
    rows = documents.join(plan, F.col("doc_id").eqNullSafe(F.col("_id"))).withColumn("_finish", F.explode("_used.finish"))
    return rows.orderBy("_finish", "_id").select(*[documents[c] for c in documents.columns])


def source_mix(spark, folder: str) -> DataFrame:
    """Mix plan of the ``documents`` table in ``folder``."""
    return mix_plan(read_documents(spark, folder))

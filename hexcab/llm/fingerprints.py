"""Document fingerprints that add up: a homomorphic hash of paragraph multisets.

Every paragraph is hashed to a wide vector and a document's fingerprint is the
sum of its paragraphs' vectors, each lane modulo a power of two.  The order of
paragraphs doesn't matter, and one can be added or taken away without reading
the rest.

A vector has two parts.  Eight lanes of 32 bits hash the whole paragraph and
tell whether two documents hold the same paragraphs.  The other 120 lanes
count the hash bits of its clauses, so that the angle between two sums
estimates how much text two documents share.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import hash_buckets, read_documents

EXACT_SEEDS, CLAUSE_SEEDS = 4, 2
# Two lanes of 30 bits share a number, so that no text has enough clauses to wrap
# them; the bit above each stays free for the carry.
LANES, LANE_BITS, NUMBERS = 2, 31, 30
_ONES = sum(1 << (LANE_BITS * i) for i in range(LANES))
_LANE = (1 << (LANE_BITS - 1)) - 1
_KEEP = _ONES * _LANE
_CARRY = _ONES << (LANE_BITS - 1)
_WORD = 0xFFFFFFFF
CLAUSE_END = r"\n|[.,;:!?]+\x20?"


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as an array of 69 numbers.

    Eight exact lanes, sixty numbers with two clause lanes each, and the
    number of clauses.  A missing text counts as empty.
    """
    text = F.coalesce(text, F.lit(""))

    def exact(lines: Column) -> Column:
        def lane(seed: int, shift: int) -> Column:
            return F.aggregate(lines, F.lit(0).cast("long"), lambda total, line: (
                total + F.shiftright(F.xxhash64(line, F.lit(seed)), shift).bitwiseAND(F.lit(_WORD))).bitwiseAND(F.lit(_WORD)))
        return F.array(*[lane(seed, shift) for seed in range(EXACT_SEEDS) for shift in (0, 32)])

    def summed(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(NUMBERS - 1)), lambda k: F.aggregate(
            hashes, F.lit(0).cast("long"), lambda total, h: (
                total + F.call_function("shiftrightunsigned", h, k).bitwiseAND(F.lit(_ONES))).bitwiseAND(F.lit(_KEEP))))

    def seeded(seed: int):
        return lambda clause: F.xxhash64(clause, F.lit(seed))

    def clause_part(clauses: Column) -> Column:
        # Each inner transform binds its hashes once; written out, they would be computed for every lane.
        sums = [F.get(F.transform(F.array(F.transform(clauses, seeded(seed))), summed), F.lit(0)) for seed in range(CLAUSE_SEEDS)]
        return F.concat(*sums, F.array(F.size(clauses).cast("long")))

    return F.concat(F.get(F.transform(F.array(F.split(text, "\n")), exact), F.lit(0)),
                    F.get(F.transform(F.array(F.filter(F.split(text, CLAUSE_END), lambda c: c != "")), clause_part), F.lit(0)))


def combined(left: Column, right: Column, remove: bool = False) -> Column:
    """Fingerprint after adding (or removing) the paragraphs of ``right``."""
    exact = 2 * EXACT_SEEDS
    last = exact + CLAUSE_SEEDS * NUMBERS

    def lane(pair: Column, i: Column) -> Column:
        a, b = pair["a"], pair["b"]
        plain = a - b if remove else a + b
        packed = (a.bitwiseOR(F.lit(_CARRY)) - b if remove else a + b).bitwiseAND(F.lit(_KEEP))
        return F.when(i < exact, plain.bitwiseAND(F.lit(_WORD))).when(i < last, packed).otherwise(plain)

    return F.transform(F.zip_with(left, right, lambda a, b: F.struct(a.alias("a"), b.alias("b"))), lane)


def as_text(vector: Column) -> Column:
    """The fingerprint as hexadecimal text."""
    return F.lower(F.array_join(F.transform(vector, lambda x: F.lpad(F.hex(x), F.lit(16), F.lit("0"))), ""))


def likeness(left: Column, right: Column) -> Column:
    """Share of text that two documents have in common, estimated from their fingerprints (0 to 1)."""
    first = 2 * EXACT_SEEDS + 1
    count = CLAUSE_SEEDS * NUMBERS

    def centred(vector: Column) -> Column:
        """Clause lanes as ones minus zeros."""
        total, half = F.element_at(vector, -1), (_LANE + 1) // 2
        lanes = F.flatten(F.transform(F.slice(vector, first, count), lambda x: F.array(
            *[F.shiftright(x, LANE_BITS * i) for i in range(LANES)])))
        return F.transform(lanes, lambda x: (F.pmod(2 * x.bitwiseAND(F.lit(_LANE)) - total + half, F.lit(2 * half)) - half).cast("double"))

    def dot(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)

    def cosine(pair: Column) -> Column:
        size = F.sqrt(dot(pair[0], pair[0]) * dot(pair[1], pair[1]))
        return F.when(size > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot(pair[0], pair[1]) / size))).otherwise(0.0)

    angle = F.get(F.transform(F.array(F.array(centred(left), centred(right))), cosine), F.lit(0))
    return F.when(left == right, F.lit(1.0)).otherwise(angle)


def with_next(documents: DataFrame) -> DataFrame:
    """Add ``next``: text and fingerprint of the row with the next smaller doc_id.

    After the smallest comes the largest again.  Rows are dealt into ranges of
    doc_id; the first row of each range also goes to the range above it, so
    that texts move once and no task needs more than its range.  Rows without
    doc_id come last; rows with equal doc_id are ordered by a hash of the text.
    """
    spark = documents.sparkSession
    count = hash_buckets(spark)
    named = documents.where("doc_id is not null")
    cuts = named.approxQuantile("doc_id", [i / count for i in range(1, count)], 0.2 / count)
    splits = [-float("inf"), *sorted(set(cuts) or {0.0}), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="doc_id", outputCol="_range", handleInvalid="keep").transform(documents)
    ranged = ranged.withColumn("_range", F.coalesce(F.col("_range").cast("int"), F.lit(-1)))
    # One row for each range.
    firsts = ranged.groupBy("_range").agg(F.max("doc_id").alias("first")).orderBy(F.desc("_range")).collect()
    above = [(firsts[i].first, firsts[i - 1]._range) for i in range(len(firsts))]
    above = spark.createDataFrame(above, "_first long, _above int")
    both = ranged.join(F.broadcast(above), F.col("doc_id").eqNullSafe(F.col("_first")), "left")
    guest = F.struct(F.col("_above").alias("range"), F.lit(True).alias("guest"))
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest"))
    both = both.withColumn("_at", F.explode(F.when(F.col("_above").isNull(), F.array(own)).otherwise(F.array(own, guest))))
    order = Window.partitionBy("_at.range").orderBy("_at.guest", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
    following = F.lead(F.struct("text", "fingerprint")).over(order)
    return both.withColumn("next", following).where(~F.col("_at.guest")).select(*documents.columns, "next")


def edit_sensitivity(documents: DataFrame) -> DataFrame:
    """Fingerprint each document and an edited version of it.

    The edited text has its second half replaced by the start of the next
    document, in falling order of doc_id.  Returns doc_id, n_chars,
    edited_sha256, both fingerprints, and the likeness of the document's
    fingerprint to the edited text's and to the next document's.
    """
    text = F.coalesce("text", F.lit(""))
    rows = with_next(documents.select("doc_id", text.alias("text")).withColumn("fingerprint", fingerprint(F.col("text"))))
    length = F.length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half), F.substring("next.text", F.lit(1), half))
    rows = rows.select("doc_id", length.cast("long").alias("n_chars"), edited.alias("edited"), F.col("fingerprint").alias("own"),
                       F.col("next.fingerprint").alias("following"))
    # Exploding one-element arrays keeps the optimizer from computing the vector again for each use.
    rows = rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "own", "following",
                       F.explode(F.array(fingerprint(F.col("edited")))).alias("changed"))
    own, changed, following = F.col("own"), F.col("changed"), F.col("following")
    return rows.select("doc_id", "n_chars", "edited_sha256", as_text(own).alias("fingerprint"),
                       as_text(changed).alias("edited_fingerprint"), likeness(own, changed).alias("near_edited"),
                       likeness(own, following).alias("near_next"))


def document_fingerprints(spark, folder: str) -> DataFrame:
    """Fingerprints of the ``documents`` table in ``folder``."""
    return edit_sensitivity(read_documents(spark, folder))

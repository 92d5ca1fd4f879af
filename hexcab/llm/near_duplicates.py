"""Near-duplicate documents by b-bit MinHash over five-word shingles.

A document's signature keeps the low 12 bits of 255 minima, five to a 64-bit
word.  Each word of the signature is one band: documents that agree on a band
are candidates.  Their likeness is estimated by counting equal lanes, corrected
for chance agreement, and what passes is confirmed on the full shingle sets.

At the default threshold two documents of likeness 0.75 share no band with
probability (1 - 0.75^5)^51, about one in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import mix, odd_numbers, read_documents, stored, texts_of, word_hashes
from .components import connected_components

SHINGLE_WORDS = 5
BANDS, ROWS, LANE_BITS = 51, 5, 12
THRESHOLD_PERCENT = 75
# Where many documents of a group are nearly alike, a longer signature of 1,020
# minima with 4 bits each tells them apart.
FINE_WORDS, FINE_LANES, FINE_BITS = 68, 15, 4
# Candidates four standard errors of the estimate below the threshold are
# still confirmed on their full sets.
MARGIN, FINE_MARGIN = 0.11, 0.057


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text.

    A text of fewer words than a shingle has one: the whole sequence.
    """
    words = word_hashes(text.lower().split())
    if not len(words):
        return words
    factors = odd_numbers(5, SHINGLE_WORDS)
    size = min(SHINGLE_WORDS, len(words))
    count = len(words) - size + 1
    sums = np.full(count, size, np.uint64)
    for i in range(size):
        sums += words[i:i + count] * factors[i]
    return np.unique(mix(sums))


def signature(shingles: np.ndarray, words: int = BANDS, lanes: int = ROWS, bits: int = LANE_BITS) -> np.ndarray:
    """The low bits of minima under different hashes, ``lanes`` packed into each 64-bit word."""
    count = words * lanes
    factors = odd_numbers(7, count).astype(np.uint32)[:, None] | np.uint32(1)
    masks = odd_numbers(11, count).astype(np.uint32)[:, None]
    values = (shingles ^ (shingles >> np.uint64(32))).astype(np.uint32)
    minima = np.full(count, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), 1024):
        np.minimum(minima, ((values[None, start:start + 1024] ^ masks) * factors).min(axis=1), out=minima)
    # The lowest bits of a product depend on few bits of its factors.
    low = ((minima * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)).astype(np.int64).reshape(words, lanes)
    return (low << (bits * np.arange(lanes))).sum(axis=1)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, signed = [], [], []
        for text in texts_of(batch):
            shingles = shingle_set(text)
            sizes.append(len(shingles))
            digests.append((shingles.sum(dtype=np.uint64), mix(shingles ^ np.uint64(77)).sum(dtype=np.uint64)))
            signed.append(signature(shingles) if len(shingles) else None)
        halves = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(halves[:, 0]), pa.array(halves[:, 1]),
             pa.array(signed, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_low", "set_high", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text) for text in texts_of(batch)]
        fine = [signature(s, FINE_WORDS, FINE_LANES, FINE_BITS) for s in sets]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                                          pa.array(fine, pa.list_(pa.int64()))], ["node", "shingles", "fine"])


def estimated_likeness(left: Column, right: Column, words: int = BANDS, lanes: int = ROWS, bits: int = LANE_BITS) -> Column:
    """Likeness of two signatures from the number of lanes that differ."""
    top = sum(1 << (bits * i + bits - 1) for i in range(lanes))
    low = top - sum(1 << (bits * i) for i in range(lanes))

    def differing(a: Column, b: Column) -> Column:
        # Adding to a lane's low bits carries into its top bit unless they are all 0.
        x = a.bitwiseXOR(b)
        return F.bit_count((x.bitwiseAND(F.lit(low)) + F.lit(low)).bitwiseOR(x).bitwiseAND(F.lit(top)))

    apart = F.aggregate(F.zip_with(left, right, differing), F.lit(0), lambda total, x: total + x)
    chance = 2.0 ** -bits
    return (1 - apart / (words * lanes) - chance) / (1 - chance)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose full shingle sets are alike enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - common
    return pairs.join(left, "a").join(right, "b").where(100 * common >= percent * union).select("a", "b")


def near_duplicate_groups(documents: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` or more.

    Returns one row per document: doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links) and kept (the document stands for
    its group).  A missing or blank text has no shingles and links with
    nothing.  Rows that repeat a doc_id share its fate.  A row without doc_id
    joins the group of an equal text, and is kept if there is none.

    Documents with equal sets are one node.  In each band the node that shares
    most bands with others is compared with the rest; nodes still apart are
    then compared with each other inside the band, so that no link is lost.
    """
    documents = documents.select("doc_id", "text")
    signed = stored(documents.mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_low long, set_high long, bands array<long>"), "signatures")
    same = ["set_low", "set_high"]
    groups = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("node"))
    nodes = stored(signed.select(F.col("doc_id").alias("node"), *same, "n_shingles", "bands")
                   .join(groups, ["node", *same]).dropDuplicates(["node"]), "nodes")

    banded = nodes.select("node", F.posexplode("bands")).select("node", F.xxhash64("pos", "col").alias("band"))
    shared = banded.groupBy("band").count().where("count > 1").select("band")
    banded = stored(banded.join(shared, "band"), "bands")
    degrees = banded.groupBy("node").agg(F.count("*").alias("degree"))
    candidates = stored(nodes.join(degrees, "node").select("node", "degree", "n_shingles", "bands"), "candidates")
    wanted = documents.join(degrees.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    sets = stored(wanted.mapInArrow(_sets, "node long, shingles array<long>, fine array<long>").dropDuplicates(["node"]), "shingles")

    alike = estimated_likeness(F.col("left.bands"), F.col("right.bands")) >= percent / 100 - MARGIN
    # Sizes alone rule out pairs: the smaller set must hold the threshold's share of the larger.
    sized = 100 * F.least("left.n_shingles", "right.n_shingles") >= percent * F.greatest("left.n_shingles", "right.n_shingles")

    # First against the band's most connected node.
    ranked = banded.join(candidates.select("node", "degree"), "node")
    heads = ranked.groupBy("band").agg(F.min(F.struct((-F.col("degree")).alias("d"), "node")).alias("head"))
    pairs = banded.join(heads.select("band", F.col("head.node").alias("b")), "band").where("node <> b")
    pairs = pairs.select(F.col("node").alias("a"), "b").distinct()
    left, right = candidates.alias("left"), candidates.alias("right")
    pairs = (pairs.join(left, F.col("a") == F.col("left.node")).join(right, F.col("b") == F.col("right.node"))
             .where(sized & alike).select("a", "b"))
    links = stored(_confirmed(pairs, sets, percent), "confirmed")
    labels = connected_components(links)

    # Then, inside bands that still hold several groups, the nodes outside the
    # band's largest group against all others.
    placed = banded.join(labels, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component"))
    counts = placed.groupBy("band", "component").count()
    largest = counts.groupBy("band").agg(F.max(F.struct("count", "component")).alias("top"), F.count("*").alias("groups"))
    largest = largest.where("groups > 1").select("band", F.col("top.component").alias("largest"))
    signed_nodes = candidates.select("node", "n_shingles", "bands").join(sets.select("node", "fine"), "node")
    open_bands = stored(placed.join(largest, "band").join(signed_nodes, "node"), "open_bands")
    left, right = open_bands.where("component <> largest").alias("left"), open_bands.alias("right")
    # A pair is looked at in the first band that it shares.
    shared_bands = F.zip_with("left.bands", "right.bands", lambda a, b: a == b)
    first = F.element_at("left.bands", F.array_position(shared_bands, F.lit(True)).cast("int"))
    first = F.xxhash64((F.array_position(shared_bands, F.lit(True)) - 1).cast("int"), first) == F.col("left.band")
    alike = estimated_likeness(F.col("left.fine"), F.col("right.fine"), FINE_WORDS, FINE_LANES, FINE_BITS) >= percent / 100 - FINE_MARGIN
    across = left.join(right, (F.col("left.band") == F.col("right.band")) & (F.col("left.component") != F.col("right.component"))
                       & ((F.col("right.component") == F.col("right.largest")) | (F.col("left.node") < F.col("right.node")))
                       & sized & first & alike)
    across = across.select(F.col("left.node").alias("a"), F.col("right.node").alias("b")).distinct()
    more = stored(_confirmed(across, sets, percent), "confirmed")
    if not more.isEmpty():
        labels = connected_components(links.union(more))

    placed = groups.join(labels, "node", "left").select(*same, F.coalesce("component", "node").alias("component"))
    result = signed.select("doc_id", "n_shingles", *same).join(placed, same, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))


def near_duplicates(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table in ``folder``."""
    return near_duplicate_groups(read_documents(spark, folder))

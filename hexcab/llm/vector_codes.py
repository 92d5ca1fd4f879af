"""Compress vectors to short codes: one codebook entry for each of their parts.

Codebooks are fitted by k-means in whole numbers, so every run gives the same
codes.  The parts of a block of vectors are held in metric trees built from the
middle out: anchors are spread over the parts, each owning those nearest to
it, anchors are merged into larger balls and split into smaller ones.  A ball
keeps the sum and number of its parts.  It inherits the codebook entries that
may be nearest to any of them from the ball around it, and drops those too far
away; once one entry is left, the ball goes to it as a whole.

Trees are stored once and used by every pass.  Only sums for each codebook
entry leave the tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

PARTS = 16
ENTRIES = 64
PASSES = 2
SCALE = 256
# Scaled components beyond this count as this; squared distances stay exact.
LARGEST = 1 << 24

_BLOCK_ROWS = 2048
_LEAF_PARTS = 32
_TREE = "points binary, members binary, parents binary, parts binary, starts binary, ends binary, centres binary, radii binary, sums binary"


def _spread_anchors(points: np.ndarray, count: int) -> np.ndarray:
    """Owner of each point among up to ``count`` anchors.

    A new anchor is the point farthest from its owner.  It takes the points
    that are nearer to it; those within half the distance between two anchors
    can't be and aren't looked at.
    """
    owner = np.zeros(len(points), np.int64)
    distance = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    anchors = [points[0]]
    while len(anchors) < count:
        far = int(np.argmax(distance))
        if distance[far] == 0:
            break
        new = points[far]
        apart = np.sqrt(((np.array(anchors) - new) ** 2).sum(axis=1))
        rows = np.flatnonzero(distance > apart[owner] / 2)
        near = np.sqrt(((points[rows] - new) ** 2).sum(axis=1))
        taken = near < distance[rows]
        owner[rows[taken]], distance[rows[taken]] = len(anchors), near[taken]
        anchors.append(new)
    return owner


class _Ball:
    """Parts within ``radius`` of ``centre``: a leaf with its rows, or two smaller balls."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, children: tuple = ()):
        self.rows, self.children = rows, children
        own = points[rows]
        self.sum = own.sum(axis=0)
        self.centre = self.sum / len(rows)
        self.radius = float(np.sqrt(((own - self.centre) ** 2).sum(axis=1).max()))


def _grow(points: np.ndarray, rows: np.ndarray) -> _Ball:
    """Tree over the rows given, from the middle out."""
    if len(rows) <= _LEAF_PARTS:
        return _Ball(points, rows)
    owner = _spread_anchors(points[rows].astype(np.float64), int(np.sqrt(len(rows))))
    if not owner.any():
        return _Ball(points, rows)
    balls = [_grow(points, rows[owner == i]) for i in np.unique(owner)]
    centres = np.array([ball.centre for ball in balls])
    radii = np.array([ball.radius for ball in balls])

    def joint(one: int) -> np.ndarray:
        return np.sqrt(((centres - centres[one]) ** 2).sum(axis=1)) + radii + radii[one]

    size = np.array([joint(i) for i in range(len(balls))])
    np.fill_diagonal(size, np.inf)
    for _ in range(len(balls) - 1):
        # The two balls that fit into the smallest one around both.
        a, b = divmod(int(np.argmin(size)), len(balls))
        balls[a] = _Ball(points, np.concatenate((balls[a].rows, balls[b].rows)), (balls[a], balls[b]))
        centres[a], radii[a] = balls[a].centre, balls[a].radius
        balls[b] = None
        size[b] = size[:, b] = np.inf
        open_ = np.isfinite(size[a])
        size[a, open_] = joint(a)[open_]
        size[open_, a] = size[a, open_]
    return next(ball for ball in balls if ball is not None)


def _forest(points: np.ndarray) -> list[bytes]:
    """Trees over each part of a block (rows, parts, components), as columns of balls; a parent comes before its children."""
    members, parents, parts, starts, ends, balls = [], [], [], [], [], []
    for part in range(points.shape[1]):
        waiting = [(_grow(points[:, part], np.arange(len(points))), -1, part * len(points))]
        while waiting:
            ball, parent, start = waiting.pop()
            place = len(balls)
            balls.append(ball)
            parents.append(parent)
            parts.append(part)
            starts.append(start)
            ends.append(start + len(ball.rows))
            if parent < 0:
                members.append(ball.rows)
            for child in ball.children:
                waiting.append((child, place, start))
                start += len(child.rows)
    ints = [np.array(v, np.int32).tobytes() for v in (np.concatenate(members), parents, parts, starts, ends)]
    return [points.astype(np.int32).tobytes(), *ints, np.array([b.centre for b in balls]).tobytes(),
            np.array([b.radius for b in balls]).tobytes(), np.array([b.sum for b in balls], np.int64).tobytes()]


def _trees(parts: int, scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["vec_ids", "labels", *(field.split()[0] for field in _TREE.split(", "))]
        for batch in batches:
            for start in range(0, len(batch), _BLOCK_ROWS):
                block = batch.slice(start, _BLOCK_ROWS)
                values = np.asarray(block.column("vector").flatten(), np.float64).reshape(len(block), parts, -1)
                points = np.clip(np.floor(values * scale), -LARGEST, LARGEST).astype(np.int64)
                columns = [[block.column("vec_id").to_pylist()], [block.column("label").to_pylist()], *([v] for v in _forest(points))]
                types = [pa.list_(pa.int64()), pa.list_(pa.string())] + [pa.binary()] * (len(names) - 2)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
    return run


def nearest_entries(tree: dict, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Send a block's trees down the codebooks (parts, entries, components).

    Returns the code and squared distance of each part (rows, parts), and the
    sum and number of the parts that each entry gets.
    """
    parts, entries, width = codebooks.shape
    points = np.frombuffer(tree["points"], np.int32).reshape(-1, parts, width).astype(np.int64)
    members, parents, part, starts, ends = (np.frombuffer(tree[k], np.int32).astype(np.int64) for k in ("members", "parents", "parts", "starts", "ends"))
    centres = np.frombuffer(tree["centres"]).reshape(-1, width)
    radii = np.frombuffer(tree["radii"])
    ball_sums = np.frombuffer(tree["sums"], np.int64).reshape(-1, width)
    sums, counts = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
    codes = np.zeros(len(members), np.int64)

    children = np.argsort(parents, kind="stable")
    first = np.searchsorted(parents[children], np.arange(len(parents) + 1))
    balls = np.flatnonzero(parents < 0)
    candidates = np.ones((len(balls), entries), bool)
    while len(balls):
        distance = np.sqrt(((centres[balls, None] - codebooks[part[balls]]) ** 2).sum(axis=2))
        distance[~candidates] = np.inf
        # An entry stays unless another is nearer to every part of the ball; the last term covers rounding.
        reach = distance.min(axis=1) + 2 * radii[balls]
        candidates = distance <= (reach + 1e-6 * (1 + reach))[:, None]
        owned = candidates.sum(axis=1) == 1
        for ball, entry in zip(balls[owned], candidates[owned].argmax(axis=1)):
            codes[starts[ball]:ends[ball]] = entry
            sums[part[ball], entry] += ball_sums[ball]
            counts[part[ball], entry] += ends[ball] - starts[ball]
        leaf = ~owned & (first[balls] == first[balls + 1])
        for ball, left in zip(balls[leaf], candidates[leaf]):
            own, left = points[members[starts[ball]:ends[ball]], part[ball]], np.flatnonzero(left)
            found = left[((own[:, None] - codebooks[part[ball], left]) ** 2).sum(axis=2).argmin(axis=1)]
            codes[starts[ball]:ends[ball]] = found
            np.add.at(sums[part[ball]], found, own)
            counts[part[ball]] += np.bincount(found, minlength=entries)
        inner = np.flatnonzero(~owned & ~leaf)
        below = [children[first[ball]:first[ball + 1]] for ball in balls[inner]]
        candidates = np.repeat(candidates[inner], [len(b) for b in below], axis=0)
        balls = np.concatenate(below) if below else np.empty(0, np.int64)

    by_row = np.empty((parts, len(points)), np.int64)
    np.put_along_axis(by_row, members.reshape(parts, -1), codes.reshape(parts, -1), axis=1)
    chosen = codebooks[np.arange(parts), by_row.T]
    return by_row.T, ((points - chosen) ** 2).sum(axis=2), sums, counts


def _entry_sums(codebooks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree in batch.to_pylist():
                _, _, sums, counts = nearest_entries(tree, codebooks)
                part, entry = np.nonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part), pa.array(entry), pa.array(list(sums[part, entry]), pa.list_(pa.int64())), pa.array(counts[part, entry])],
                    ["part", "entry", "sums", "count"])
    return run


def _codes(codebooks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree in batch.to_pylist():
                codes, errors, _, _ = nearest_entries(tree, codebooks)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tree["vec_ids"], pa.int64()), pa.array(tree["labels"], pa.string()),
                     pa.array(list(codes), pa.list_(pa.int64())), pa.array(errors.sum(axis=1))], ["vec_id", "label", "codes", "error"])
    return run


def usable_vectors(vectors: DataFrame, parts: int = PARTS) -> DataFrame:
    """vec_id, vector and label of the rows whose ``embedding`` is whole.

    Vectors with a missing or non-finite component are left out, and so are
    those that can't be cut into ``parts`` or differ in length from that of
    the smallest vec_id.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), F.col("label").cast("string").alias("label"))
    rows = rows.where(F.coalesce(finite, F.lit(False)) & (F.size("vector") > 0) & (F.size("vector") % parts == 0))
    first = rows.agg(F.min(F.struct(F.col("vec_id").isNull(), "vec_id", F.size("vector").alias("length"))).alias("first")).first().first
    return rows.where(F.size("vector") == (first.length if first else 0))


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, passes: int = PASSES,
                     scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks (parts, entries, components).

    Components are multiplied by ``scale`` and rounded down.  Codebooks start
    from the vectors with the smallest vec_ids, fewer if there are fewer; each
    of the ``passes`` replaces an entry by the mean, rounded down, of the parts
    nearest to it.  The codes have vec_id, label (as text), codes and error,
    the squared distance to the entries.  Repeated rows count as often as they
    come; a missing vec_id comes last.
    """
    rows = usable_vectors(vectors, parts)
    seeds = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    if not seeds:
        return rows.select("vec_id", "label", F.array().cast("array<long>").alias("codes"), F.lit(0).cast("long").alias("error")), np.empty((parts, 0, 0), np.int64)
    seeds = np.array([row.vector for row in seeds]).reshape(len(seeds), parts, -1).transpose(1, 0, 2)
    codebooks = np.clip(np.floor(seeds * scale), -LARGEST, LARGEST).astype(np.int64)
    trees = stored(rows.mapInArrow(_trees(parts, scale), "vec_ids array<long>, labels array<string>, " + _TREE), "trees")
    for _ in range(passes):
        sums = trees.mapInArrow(_entry_sums(codebooks), "part long, entry long, sums array<long>, count long")
        totals = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(codebooks.shape[2])]
        codebooks = codebooks.copy()
        # One row for each codebook entry.
        for part, entry, count, *total in sums.groupBy("part", "entry").agg(F.sum("count"), *totals).collect():
            codebooks[part, entry] = np.array(total) // count
    return trees.mapInArrow(_codes(codebooks), "vec_id long, label string, codes array<long>, error long"), codebooks


def vector_codes(spark, folder: str) -> DataFrame:
    """Codes of the ``embeddings`` table in ``folder`` as hex digits, with the error of each label's vectors."""
    codes, codebooks = compress_vectors(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    codes = stored(codes, "codes")
    labels = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return codes.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))

"""Boosted regression trees, trained on blocks of rows that stay cached.

Every feature is cut into at most ``BINS`` ranges, so a row takes one byte for
each feature and eight for what is still to be explained.  A tree grows one
level at a time: each task adds up its rows by node, feature and range, and
only these sums travel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 32
# Ranges are chosen from this many quantiles of each feature.
QUANTILES = 10_000
# Fewer rows than this aren't worth a task of their own.
TASK_ROWS = 100_000
# The first tree counts in full, each later one with this part.
STEP = 0.2

# The ranges and what is left to explain of a block's rows.
Block = tuple[np.ndarray, np.ndarray]
# For each node of a level: the feature it splits by, and the last range that goes left.
Level = tuple[np.ndarray, np.ndarray]


def cut_points(values: np.ndarray) -> np.ndarray:
    """Points between neighbouring values that cut sorted ``values`` into about equal parts."""
    distinct, counts = np.unique(values, return_counts=True)
    middles = (distinct[:-1] + distinct[1:]) / 2
    if len(middles) < BINS:
        return middles
    upto = np.cumsum(counts)
    part = goal = len(values) / BINS
    chosen = []
    for before, after, middle in zip(upto, upto[1:], middles):
        if abs(before - goal) < abs(after - goal):
            chosen.append(middle)
            goal += part
    return np.array(chosen)


def _ranges(columns: list[np.ndarray], cuts: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(points, column).astype(np.uint8) for points, column in zip(cuts, columns)])


def _packed(cuts: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, label = (column.to_numpy() for column in batch.columns)
            yield pa.RecordBatch.from_arrays([pa.array([_ranges(columns, cuts).tobytes()], pa.binary()), pa.array([label.tobytes()], pa.binary())],
                                             ["ranges", "rest"])
    return run


def _nodes(ranges: np.ndarray, levels: list[Level]) -> np.ndarray:
    """The node that each row reaches below ``levels``."""
    rows = np.arange(ranges.shape[1])
    node = np.zeros(len(rows), np.intp)
    for feature, last in levels:
        node = 2 * node + (ranges[feature[node], rows] > last[node])
    return node


def _sums(levels: list[Level], features: int) -> Callable[[Iterator[Block]], Iterator[np.ndarray]]:
    """Rows and their rest by feature, node and range."""
    def run(blocks: Iterator[Block]) -> Iterator[np.ndarray]:
        size = BINS << len(levels)
        sums = np.zeros((2, features, size))
        for ranges, rest in blocks:
            start = _nodes(ranges, levels) * BINS
            for feature, column in enumerate(ranges):
                place = start + column
                sums[0, feature] += np.bincount(place, minlength=size)
                sums[1, feature] += np.bincount(place, rest, size)
        yield sums.reshape(2, features, -1, BINS)
    return run


def best_splits(sums: np.ndarray) -> tuple[Level, np.ndarray]:
    """The split of each node that explains most, and the mean rest of its two children."""
    left = sums.cumsum(axis=3)
    right = left[..., -1:] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - left[1, ..., -1:] ** 2 / left[0, ..., -1:]
    gain = np.where((left[0] > 0) & (right[0] > 0), gain, 0.0).transpose(1, 0, 2).reshape(sums.shape[2], -1)
    feature, last = np.divmod(gain.argmax(axis=1), BINS)
    # A node that no split improves sends all its rows left.
    last = np.where(gain.max(axis=1) > 0, last, BINS - 1)
    node = np.arange(len(feature))
    rows, rest = np.stack([side[:, feature, node, last] for side in (left, right)], axis=2).reshape(2, -1)
    return (feature, last), rest / np.maximum(rows, 1)


def _explained(levels: list[Level], means: np.ndarray) -> Callable[[Block], Block]:
    return lambda block: (block[0], block[1] - means[_nodes(block[0], levels)])


def fit_trees(train: DataFrame, features: list[str], label: str, trees: int, depth: int) -> Callable[..., Column]:
    """Learn ``label`` from ``features``, all of them doubles without nulls.

    Returns a function that predicts from the feature columns, given in the same order.
    """
    wrong = F.col(label).isNull() | F.isnan(label)
    train = train.select(*features, F.when(wrong, F.raise_error(F.lit(f"{label} is missing or NaN"))).otherwise(F.col(label)).alias(label)).persist()
    rows = train.count()
    if not rows:
        raise ValueError(f"no rows to learn {label} from")
    size = min(rows, QUANTILES)
    # One string instead of thousands of literals keeps the plan small.
    places = F.split(F.lit(",".join(str((i + 0.5) / size) for i in range(size))), ",").cast("array<double>")
    cuts = [cut_points(np.array(values)) for values in train.select(*[F.percentile_approx(c, places, QUANTILES) for c in features]).first()]
    tasks = min(train.sparkSession.sparkContext.defaultParallelism, 1 + rows // TASK_ROWS)
    blocks = train.coalesce(tasks).mapInArrow(_packed(cuts), "ranges binary, rest binary").rdd.map(
        lambda row: (np.frombuffer(row.ranges, np.uint8).reshape(len(features), -1), np.frombuffer(row.rest)))
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    source, model = train, []
    for _ in range(trees):
        levels: list[Level] = []
        for _ in range(depth):
            level, means = best_splits(blocks.mapPartitions(_sums(levels, len(features))).reduce(np.add))
            levels.append(level)
            if len(levels) == 1:
                # These blocks are cached by now.
                source.unpersist()
        means = means * STEP if model else means
        model.append((levels, means))
        source, blocks = blocks, blocks.map(_explained(levels, means)).persist(StorageLevel.MEMORY_AND_DISK)
    source.unpersist()
    blocks.unpersist()

    @F.pandas_udf("double")
    def predict(*columns: pd.Series) -> pd.Series:
        ranges = _ranges([column.to_numpy() for column in columns], cuts)
        return pd.Series(sum(means[_nodes(ranges, levels)] for levels, means in model))

    return predict

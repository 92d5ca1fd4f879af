"""Score texts with a class-based bigram model trained on the corpus itself.

The probability of a word is that of its class after the previous word's
class, times that of the word within its class.  Exchange clustering moves a
word to the class that makes neighbouring classes most predictable.  The most
frequent words found the classes, moving one at a time.  Then every other word
seen more than once moves, each judged by its neighbours in the whole corpus;
these moves don't depend on each other and are spread over all tasks.  Words
seen once stand for unknown ones and have a class of their own.

Counts cover the whole corpus.  Documents are stored as chunks of numbered
words, each with its own vocabulary, so that counts and answers travel once
for each word of a chunk instead of once for each word of the text.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import hash_buckets, mix, read_documents, stored, texts_of, word_hashes

CHUNK_TOKENS = 3_000_000
# How many words found the classes; all others join them.
FOUNDING_WORDS = 1000
CLASSES = 32
SWEEPS = 8
# Neighbour counts that a task holds before it adds up equal ones.
HELD_COUNTS = 4_000_000
END = np.uint64(0x5EED)


def _chunk(texts: list[np.ndarray], docs: list[int], held: list[bool]) -> list:
    """One chunk: distinct words with their training counts, and the texts as word numbers."""
    tokens = np.concatenate(texts)
    lengths = np.array([len(t) for t in texts])
    words, numbers = np.unique(tokens, return_inverse=True)
    learned = np.repeat(~np.array(held), lengths)
    counts = np.bincount(numbers[learned], minlength=len(words))
    # Frequent words get small numbers, which pack better.
    order = np.argsort(-np.bincount(numbers, minlength=len(words)), kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    # Bytes of equal weight lie together.
    packed = zlib.compress(place[numbers].astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)
    # The table is written once, so a random number can name the chunk.
    return [uuid.uuid4().int >> 65, words[order].view(np.int64), counts[order], docs, lengths, held, packed]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def pack(rows: tuple) -> pa.RecordBatch:
        types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()),
                 pa.list_(pa.bool_()), pa.binary()]
        names = ["chunk", "words", "counts", "docs", "lengths", "held", "tokens"]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(_chunk(*rows), types)], names)

    texts, docs, held, size = [], [], [], 0
    for batch in batches:
        ids, out = batch.column("doc_id").to_pylist(), batch.column("held_out").to_pylist()
        for doc, unseen, text in zip(ids, out, texts_of(batch)):
            words = np.append(word_hashes(text.lower().split()), END)
            texts.append(words)
            docs.append(doc)
            held.append(unseen)
            size += len(words)
            if size >= CHUNK_TOKENS:
                yield pack((texts, docs, held))
                texts, docs, held, size = [], [], [], 0
    if texts:
        yield pack((texts, docs, held))


def _tokens(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _head_pairs(head: np.ndarray):
    """Count neighbouring pairs of the given words (sorted hashes) in training texts; other words share one number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = len(head)
        for batch in batches:
            for row in batch.to_pylist():
                words = np.array(row["words"], np.int64).view(np.uint64)
                at = np.minimum(np.searchsorted(head, words), rest - 1)
                places = np.where(head[at] == words, at, rest)[_tokens(row["tokens"])]
                lengths = np.array(row["lengths"])
                first = np.zeros(len(places), bool)
                first[np.cumsum(lengths)[:-1]] = True
                first[0] = True
                use = np.repeat(~np.array(row["held"], bool), lengths) & ~first
                pairs, counts = np.unique((np.roll(places, 1) * (rest + 1) + places)[use], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "count"])
    return run


def _f(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> tuple[np.ndarray, np.ndarray]:
    """Class of each word from a matrix of neighbour counts, most frequent first.

    The last row and column stand for all other words, which keep a class of
    their own.  Each step takes a word out and puts it where the mutual
    information of neighbouring classes is highest.  Also returns how often
    each class follows each.
    """
    count = len(pairs) - 1
    where = np.append(np.arange(count) % classes, classes)
    member = np.eye(classes + 1)[where]
    grid = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for word in range(count):
            after, before, self_ = pairs[word] @ member, pairs[:, word] @ member, pairs[word, word]
            old = where[word]
            after[old] -= self_
            before[old] -= self_
            grid[old] -= after
            grid[:, old] -= before
            grid[old, old] -= self_
            rows, columns = _f(grid + after) - _f(grid), _f(grid + before[:, None]) - _f(grid)
            own = np.diag(grid)
            gain = (rows.sum(axis=1) - np.diag(rows) + columns.sum(axis=0) - np.diag(columns) + _f(own + after + before + self_) - _f(own))
            out, in_ = grid.sum(axis=1), grid.sum(axis=0)
            gain -= _f(out + after.sum() + self_) - _f(out) + _f(in_ + before.sum() + self_) - _f(in_)
            new = int(np.argmax(gain[:classes]))
            grid[new] += after
            grid[:, new] += before
            grid[new, new] += self_
            member[word, old], member[word, new] = 0, 1
            where[word] = new
            moved += new != old
        if not moved:
            break
    return where[:count], grid


def _neighbours(head: np.ndarray, head_class: np.ndarray, classes: int, buckets: int):
    """Count the classes before and after each word that has none yet, in training texts.

    Gives a row for each bucket of words: the words, how many counts each has,
    and the counts with their cells (class before, or ``classes`` + 1 + class
    after; ``classes`` stands for words without a class).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = 2 * (classes + 1)
        for batch in batches:
            for row in batch.to_pylist():
                words = np.array(row["words"], np.int64).view(np.uint64)
                at = np.minimum(np.searchsorted(head, words), len(head) - 1)
                kind = np.where(head[at] == words, head_class[at], classes)
                # Words are numbered by bucket, so that a bucket's counts lie together.
                bucket = (mix(words) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                place = np.empty_like(order)
                place[order] = np.arange(len(order))
                tokens = _tokens(row["tokens"])
                kinds = kind[tokens]
                # Each text ends with an end, which also comes before the next one's first word.
                use = np.repeat(~np.array(row["held"], bool), row["lengths"]) & (kinds == classes)
                own = place[tokens[use]] * width
                cells, counts = np.unique(np.concatenate([own + np.roll(kinds, 1)[use], own + classes + 1 + np.roll(kinds, -1)[use]]),
                                          return_counts=True)
                numbers, sizes = np.unique(cells // width, return_counts=True)
                named, of = words[order][numbers].view(np.int64), bucket[order][numbers]
                starts = np.flatnonzero(np.diff(of, prepend=-1))
                ends, edges = np.append(starts[1:], len(of)), np.append(0, np.cumsum(sizes))
                cells, counts = (cells % width).astype(np.uint8), counts.astype("<u4")
                for a, b in zip(starts, ends):
                    span = slice(edges[a], edges[b])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([of[a]]), *(pa.array([v.tobytes()], pa.binary()) for v in (
                            named[a:b], sizes[a:b].astype("<u4"), cells[span], counts[span]))],
                        ["bucket", "words", "sizes", "cells", "counts"])
    return run


def _added_up(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts by word and cell, in that order, equal ones added."""
    words, cells, counts = (np.concatenate(column) for column in zip(*parts))
    order = np.lexsort((cells, words))
    words, cells, counts = words[order], cells[order], counts[order]
    first = np.ones(len(words), bool)
    first[1:] = (words[1:] != words[:-1]) | (cells[1:] != cells[:-1])
    starts = np.flatnonzero(first)
    return words[starts], cells[starts], np.add.reduceat(counts, starts)


def joined_classes(words: np.ndarray, cells: np.ndarray, counts: np.ndarray, grid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class that each word seen more than once joins.

    ``words`` is sorted; each row holds how often a word has a neighbour of a
    class, as cells of ``_neighbours``.  ``grid`` counts how often each class
    follows each; its last class holds the words that have yet to join.
    """
    classes = len(grid) - 1
    starts = np.flatnonzero(np.diff(words, prepend=words[0] - 1))
    # Every occurrence has one neighbour before it.
    seen = np.add.reduceat(np.where(cells <= classes, counts, 0), starts)
    often = np.repeat(seen > 1, np.diff(np.append(starts, len(words))))
    words, cells, counts, seen = words[often], cells[often], counts[often], seen[seen > 1]
    if not len(words):
        return words, words
    starts = np.flatnonzero(np.diff(words, prepend=words[0] - 1))
    # Row of a cell: how often its class has each class on that side.
    beside = np.vstack([grid, grid.T])[:, :classes]
    gain = np.zeros((len(starts), classes))
    for at in range(0, len(starts), 1 << 14):
        part = starts[at:at + (1 << 14)]
        end = starts[at + (1 << 14)] if at + (1 << 14) < len(starts) else len(words)
        now = beside[cells[part[0]:end]]
        gain[at:at + len(part)] = np.add.reduceat(_f(now + counts[part[0]:end, None]) - _f(now), part - part[0], axis=0)
    # A neighbour before and one after of the class joined count in the same place.
    own = np.zeros((2, len(starts), classes + 1))
    own[cells // (classes + 1), np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(words)))), cells % (classes + 1)] = counts
    before, after = own[:, :, :classes]
    now = np.diag(grid)[:classes]
    gain += _f(now + before + after) - _f(now + before) - _f(now + after) + _f(now)
    for sums in (grid.sum(axis=1)[:classes] + before, grid.sum(axis=0)[:classes] + after):
        gain -= _f(sums + seen[:, None]) - _f(sums)
    return words[starts], np.argmax(gain, axis=1)


def _joining(grid: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.frombuffer(row["sizes"], "<u4")
                parts.append((np.repeat(np.frombuffer(row["words"], np.int64), sizes), np.frombuffer(row["cells"], np.uint8),
                              np.frombuffer(row["counts"], "<u4").astype(np.int64)))
                held += len(parts[-1][0])
                if held > HELD_COUNTS:
                    parts = [_added_up(parts)]
                    # Counts that stay apart must not be sorted again for each row.
                    held = -len(parts[0][0])
        if parts:
            words, found = joined_classes(*_added_up(parts), grid)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(found, pa.int32())], ["word", "kind"])
    return run


def _classified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as classes, with the sums of its words' counts that the scores need."""
    names = ["doc_id", "held_out", "n_tokens", "n_known", "base", "emitted", "n_unknown", "classes"]
    for batch in batches:
        for row in batch.to_pylist():
            counts, kind = np.array(row["totals"], np.int64), np.array(row["kinds"], np.uint8)
            tokens, ends = _tokens(row["tokens"]), np.cumsum(row["lengths"])
            starts = np.append(0, ends[:-1])
            known, base = (counts > 0)[tokens], np.log10(counts + 1.0)[tokens]
            emitted = np.log10(np.maximum(counts, 1.0))[tokens]
            kinds = kind[tokens].tobytes()
            sums = [np.add.reduceat(v, starts) for v in (known.astype(np.int64), base, emitted)]
            size = np.array(row["lengths"], np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["docs"], pa.int64()), pa.array(row["held"], pa.bool_()), pa.array(size), *map(pa.array, sums),
                 pa.array(size - sums[0]), pa.array([kinds[a:b] for a, b in zip(starts, ends)], pa.binary())], names)


def _transitions(kinds: int, end_class: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(kinds * kinds, np.int64)
        for batch in batches:
            for text in batch.column("classes").to_pylist():
                now = np.frombuffer(text, np.uint8).astype(np.int64)
                total += np.bincount(np.append(end_class, now[:-1]) * kinds + now, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "count"])
    return run


def _followed(kinds: int, end_class: int, cost: np.ndarray):
    """Sum over a text of the log probability of each class, less its size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for text in batch.column("classes").to_pylist():
                now = np.frombuffer(text, np.uint8).astype(np.int64)
                sums.append(float(cost[np.append(end_class, now[:-1]) * kinds + now].sum()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.float64())], [*batch.schema.names[:-1], "followed"])
    return run


def class_model_scores(documents: DataFrame) -> DataFrame:
    """Log10 probability of each text under the class model and a plain one.

    ``documents`` has doc_id, text and held_out; the model learns from rows
    that aren't held out.  Returns doc_id, held_out, n_tokens (words and one
    end), n_known (seen in training), train_tokens, base_score (single words,
    one added to each count) and score.  All unknown words are one type, in
    either model.  A missing text has the end alone; rows are scored and
    learned from as often as they come.
    """
    spark = documents.sparkSession
    chunks = stored(documents.select("doc_id", "text", "held_out").mapInArrow(
        _chunks, "chunk long, words array<long>, counts array<long>, docs array<long>, lengths array<long>, held array<boolean>, tokens binary"),
        "chunks")
    asked = chunks.select("chunk", F.posexplode(F.arrays_zip("words", "counts"))).select(
        "chunk", F.col("pos").alias("place"), F.col("col.words").alias("word"), F.col("col.counts").alias("count"))
    totals = stored(asked.groupBy("word").agg(F.sum("count").alias("total")).where("total > 0"), "totals")
    tokens, types, once, twice = totals.agg(F.coalesce(F.sum("total"), F.lit(0)), F.count("*"), F.count(F.when(F.col("total") == 1, 1)),
                                            F.count(F.when(F.col("total") == 2, 1))).first()
    top = totals.where("total > 1").orderBy(F.desc("total"), "word").limit(FOUNDING_WORDS).select("word").toPandas()["word"]
    top = top.to_numpy(np.int64).view(np.uint64)
    classes = spark.createDataFrame([], "word long, kind int")
    if len(top):
        head = np.sort(top)
        # At most one cell for each pair of founding words.
        cells = chunks.select("words", "lengths", "held", "tokens").mapInArrow(_head_pairs(head), "pair long, count long")
        cells = cells.groupBy("pair").agg(F.sum("count").alias("count")).toPandas()
        pairs = np.zeros((len(head) + 1) ** 2)
        pairs[cells["pair"].to_numpy(np.int64)] = cells["count"]
        # Clustering starts with the most frequent words.
        order = np.append(np.searchsorted(head, top), len(head))
        found, grid = exchange_classes(pairs.reshape(len(head) + 1, -1)[np.ix_(order, order)], CLASSES)
        head_class = np.empty(len(head), np.int64)
        head_class[order[:-1]] = found
        buckets = hash_buckets(spark)
        beside = chunks.select("words", "lengths", "held", "tokens").mapInArrow(
            _neighbours(head, head_class, CLASSES, buckets), "bucket long, words binary, sizes binary, cells binary, counts binary")
        joined = beside.repartition(buckets, "bucket").drop("bucket").mapInArrow(_joining(grid), "word long, kind int")
        founding = spark.createDataFrame(list(zip(top.view(np.int64).tolist(), found.tolist())), "word long, kind int")
        classes = stored(joined.union(founding), "classes")

    # Words seen once or never share the class after the last.
    rare = CLASSES
    known = totals.join(classes, "word", "left").select("word", "total", F.coalesce("kind", F.lit(rare)).alias("kind"))
    answer = F.struct("place", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("kind", F.lit(rare)).alias("kind"))
    answers = asked.join(known, "word", "left").groupBy("chunk").agg(F.sort_array(F.collect_list(answer)).alias("answers"))
    answers = answers.select("chunk", F.col("answers.total").alias("totals"), F.col("answers.kind").alias("kinds"))
    texts = stored(chunks.select("chunk", "words", "docs", "lengths", "held", "tokens").join(answers, "chunk").drop("chunk", "words").mapInArrow(
        _classified, "doc_id long, held_out boolean, n_tokens long, n_known long, base double, "
        "emitted double, n_unknown long, classes binary"), "texts")

    kinds = CLASSES + 1
    # The end of a text comes before the next one's first word.
    ends = classes.where(F.col("word") == F.lit(int(END))).first()
    end_class = ends.kind if ends else rare
    cells = texts.where("not held_out").select("classes").mapInArrow(_transitions(kinds, end_class), "pair long, count long")
    grid = np.zeros(kinds * kinds)
    for pair, count in cells.groupBy("pair").agg(F.sum("count")).collect():
        grid[pair] = count
    grid = grid.reshape(kinds, kinds)
    sizes = grid.sum(axis=0)
    # Rare transitions lean on how frequent the class is; each class keeps a little.
    share = (sizes + 1) / (sizes.sum() + kinds)
    chance = (grid + kinds * share) / (grid.sum(axis=1, keepdims=True) + kinds)
    # Within its class a word has its share of the class; words seen once and unknown ones divide theirs.
    unknown = (once + 1) / (once + 2 * twice + 2)
    size = np.maximum(sizes, 1)
    size[rare] = max(once, 1) / (1 - unknown) if once else 1.0
    cost = (np.log10(chance) - np.log10(size)).ravel()
    # An unknown word is counted as one of those seen once; this is the difference.
    unknown_gain = float(np.log10(unknown * size[rare]))
    scored = texts.mapInArrow(_followed(kinds, end_class, cost), "doc_id long, held_out boolean, n_tokens long, n_known long, "
                              "base double, emitted double, n_unknown long, followed double")
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(tokens + types + 1))).alias("base_score"),
        (F.col("followed") + F.col("emitted") + F.col("n_unknown") * unknown_gain).alias("score"))


def class_scores(spark, folder: str) -> DataFrame:
    """Scores of the ``documents`` table in ``folder``; about a seventh, chosen by doc_id, is held out."""
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return class_model_scores(read_documents(spark, folder).withColumn("held_out", held))

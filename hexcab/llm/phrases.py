"""Mine phrases whose words occur together far more often than apart.

Every place where a word starts is a suffix of its text.  Suffixes are dealt to
tasks by their leading two words and sorted there by three-way partitioning,
one word after the other: the suffixes equal to the pivot are the places of one
phrase, so their number is its count.  Partitions with fewer places than a
phrase needs are given up unsorted.

Equal suffixes of a block of text travel once, with their number, so that a
passage with thousands of copies doesn't fill one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import mix, odd_numbers, read_documents, stored, texts_of, word_hashes

LONGEST = 4
LEAST_COUNT = 30
TOP = 2000
NO_LANGUAGE = "und"
# A longer phrase stands for a part of it that it covers to this percentage.
COVERED_PERCENT = 80

_BLOCK_BYTES = 3_000_000
_BUCKET_SUFFIXES = 1_000_000
# Bits of the filter that knows frequent words; a full filter only lets more suffixes pass.
_FILTER_BITS = 25
# 0xFF never occurs in UTF-8, so it can mark where a piece of text ends.
_MARK = b"\xff"
_CLEAN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + 10 * _MARK)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list]]:
    """Blocks of texts: distinct words, the word number at each place, its language number, and the languages.

    Word number 0 marks the end of a piece.
    """
    def block(texts: list[bytes], langs: list[str]) -> tuple:
        lists = [(text.translate(_CLEAN).replace(_MARK, b" \xff ") + b" \xff").split() for text in texts]
        numbers, words = pd.factorize(np.array([_MARK] + [word for found in lists for word in found], dtype=object))
        lang_numbers, names = pd.factorize(np.array(langs, dtype=object))
        return words, numbers[1:], np.repeat(lang_numbers, [len(found) for found in lists]), list(names)

    texts, langs, size = [], [], 0
    for batch in batches:
        for text, lang in zip(texts_of(batch), batch.column("lang").to_pylist()):
            texts.append(text)
            langs.append(lang)
            size += len(text) + 1
            if size >= _BLOCK_BYTES:
                yield block(texts, langs)
                texts, langs, size = [], [], 0
    if texts:
        yield block(texts, langs)


def _keys(words: np.ndarray, places: np.ndarray, langs: np.ndarray, names: list) -> np.ndarray:
    """A hash of language and word for each place; 0 at the end of a piece."""
    keys = mix(word_hashes(list(words))[places] + mix(word_hashes([name.encode() for name in names]))[langs])
    return np.where(places == 0, np.uint64(0), np.maximum(keys, np.uint64(1)))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, places, langs, names in _blocks(batches):
        keys, first, counts = np.unique(_keys(words, places, langs, names), return_index=True, return_counts=True)
        real = keys != 0
        first = first[real]
        yield pa.RecordBatch.from_arrays(
            [pa.array([names[i] for i in langs[first]], pa.string()), pa.array(list(words[places[first]]), pa.binary()).cast(pa.string()),
             pa.array(keys[real].view(np.int64)), pa.array(counts[real])], ["lang", "word", "key", "count"])


def _suffixes(frequent: np.ndarray, buckets: int):
    """Leading words of each suffix that starts with two frequent words, dealt to buckets by these two."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = odd_numbers(31, LONGEST)
        for block in _blocks(batches):
            keys = _keys(*block)
            slots = keys & np.uint64((1 << _FILTER_BITS) - 1)
            known = (frequent[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1)
            keys = np.append(keys * known, np.zeros(LONGEST, np.uint64))
            starts = np.flatnonzero((keys[:-1] != 0) & (keys[1:] != 0))
            leading = [keys[starts], keys[starts + 1]]
            for depth in range(2, LONGEST):
                leading.append(np.where(leading[-1] != 0, keys[starts + depth], np.uint64(0)))
            pair = mix(leading[0] * factors[0] + leading[1] * factors[1])
            whole = pair + sum(mix(leading[i] * factors[i]) for i in range(2, LONGEST))
            _, first, counts = np.unique(whole, return_index=True, return_counts=True)
            order = np.argsort(pair[first])
            first, counts = first[order], counts[order].astype(np.int32)
            bucket = ((pair[first] >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            leading = np.stack([column[first] for column in leading])
            cuts = np.append(np.flatnonzero(np.diff(bucket, prepend=np.uint64(buckets))), len(bucket))
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[cuts[:-1]].astype(np.int64)),
                 pa.array([leading[:, a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                 pa.array([counts[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())], ["bucket", "leading", "counts"])
    return run


def frequent_prefixes(leading: np.ndarray, counts: np.ndarray, least: int) -> tuple[list, list]:
    """Phrases of two words or more with ``least`` places, and how many they have.

    ``leading`` has a row for each depth and a column for each suffix; 0 ends
    a suffix.  Columns are partitioned around a pivot at one depth, and those
    equal to it again at the next.
    """
    phrases, sizes = [], []
    open_parts = [(np.arange(leading.shape[1]), 0)]
    while open_parts:
        rows, depth = open_parts.pop()
        if counts[rows].sum() < least:
            continue
        words = leading[depth, rows]
        pivot = words[len(words) // 2]
        open_parts += [(rows[words < pivot], depth), (rows[words > pivot], depth)]
        equal = rows[words == pivot]
        size = int(counts[equal].sum())
        if pivot == 0 or size < least:
            continue
        if depth:
            phrases.append(leading[:depth + 1, equal[0]].view(np.int64))
            sizes.append(size)
        if depth + 1 < len(leading):
            open_parts.append((equal, depth + 1))
    return phrases, sizes


def _sorted_bucket(least: int):
    def run(bucket: pa.Table) -> pa.Table:
        leading = np.concatenate([np.frombuffer(part, np.uint64).reshape(LONGEST, -1) for part in bucket.column("leading").to_pylist()], axis=1)
        counts = np.concatenate([np.frombuffer(part, np.int32) for part in bucket.column("counts").to_pylist()]).astype(np.int64)
        phrases, sizes = frequent_prefixes(leading, counts, least)
        return pa.table({"words": pa.array(phrases, pa.list_(pa.int64())), "count": pa.array(sizes, pa.int64())})
    return run


def _frequent_filter(words: DataFrame) -> np.ndarray:
    """A bit for each hash value that a frequent word has; of fixed size, whatever the vocabulary."""
    slot = F.col("key").bitwiseAND(F.lit((1 << _FILTER_BITS) - 1))
    cells = words.groupBy(F.shiftright(slot, 6).alias("cell")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(1 << (_FILTER_BITS - 6), np.uint64)
    table[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy().view(np.uint64)
    return table


def mine_phrases(documents: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to four words of each language.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line
    breaks; phrases lie within a piece and have ``least`` places or more.  A
    phrase scores 2,000,000 * a / (l + r), rounded down, where a, l and r count
    the phrase, its first words and its other words; the lowest of its cuts
    counts.  Phrases that a longer one covers to 80% are left out.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score.
    Missing texts are empty, a missing language is ``und``, and repeated rows
    count as often as they come.  Texts may be of any length, but a block of
    them, at least one text, has to fit in a task's memory.
    """
    texts = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    counted = texts.mapInArrow(_word_counts, "lang string, word string, key long, count long")
    words = stored(counted.groupBy("lang", "word", "key").agg(F.sum("count").alias("count")), "words")
    sizes = words.groupBy("lang").agg(F.sum("count").alias("n"))
    common = words.where(F.col("count") >= least)
    total = words.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    buckets = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // _BUCKET_SUFFIXES)
    suffixes = texts.mapInArrow(_suffixes(_frequent_filter(common), buckets), "bucket long, leading binary, counts binary")
    # As many tasks as buckets, so that tasks don't grow with the texts.
    phrases = stored(suffixes.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(
        lambda bucket: _sorted_bucket(least)(bucket.select(["leading", "counts"])), "words array<long>, count long"), "phrases")

    counts = phrases.union(common.select(F.array("key"), "count"))
    cut = phrases.select("words", F.col("count").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut"))
    cut = cut.withColumns({"first": F.expr("slice(words, 1, cut)"), "rest": F.expr("slice(words, cut + 1, size(words))")})
    cut = cut.join(counts.select(F.col("words").alias("first"), F.col("count").alias("l")), "first")
    cut = cut.join(counts.select(F.col("words").alias("rest"), F.col("count").alias("r")), "rest")
    score = F.expr("(cast(a as decimal(20)) * 2000000) div (cast(l as decimal(20)) + r)")
    scored = cut.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst"))

    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), i -> slice(words, i, n))))")
    longer = phrases.where(F.size("words") > 2).select(F.explode(inner).alias("words"), "count")
    longer = longer.groupBy("words").agg(F.max("count").alias("longer"))
    covered = F.expr(f"cast(longer as decimal(20)) * 100 >= cast(a as decimal(20)) * {COVERED_PERCENT}")
    kept = scored.join(longer, "words", "left").where(~F.coalesce(covered, F.lit(False)))
    kept = kept.select("words", "a", "worst.l", "worst.r", "worst.score")

    # Ties go by the text, which only phrases that may still be listed need.
    kept = kept.join(common.select("lang", F.col("key").alias("_key")), F.col("words")[0] == F.col("_key")).drop("_key")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    listed = kept.withColumn("rank", F.rank().over(order)).where(F.col("rank") <= top).drop("rank")
    spelled = listed.select("*", F.posexplode("words").alias("place", "key")).join(common.select("key", "word"), "key")
    spelled = spelled.groupBy("lang", "words", "a", "l", "r", "score").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("spelled"))
    spelled = spelled.withColumn("phrase", F.array_join("spelled.word", " "))
    ranked = spelled.withColumn("rank", F.row_number().over(order.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long"))
    return ranked.where(F.col("rank") <= top).join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def common_phrases(spark, folder: str) -> DataFrame:
    """Best phrases of each language in the ``documents`` table in ``folder``."""
    return mine_phrases(read_documents(spark, folder))

"""Remove every byte that lies in a passage of 400 bytes found elsewhere too.

Sorting all suffixes of a corpus takes several times its size on disk.  Here a
sample of positions carries the comparison and the rest is induced from it.
A window of 400 bytes is represented by the smallest hash among the strings of
250 bytes inside it, so equal windows have equal representatives, and
neighbouring windows mostly share one.  Such a run of windows is dropped if
its representative occurs once, and is repeated as a whole if another run has
the same bytes.  Only where a repeated passage begins, ends or was edited are
single windows compared.

Many passages of 50 words are shorter than that.  They stay in the text, but are
found in the same way, with words in place of bytes, and counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import discard, mix, odd_numbers, read_documents, stored, texts_of, word_hashes

PASSAGE_BYTES = 400
SAMPLE_BYTES = 250
PASSAGE_WORDS = 50
SAMPLE_WORDS = 12
# Windows hashed at once, which bounds the memory for a text of any length.
_BLOCK = 1 << 17
_PLACE = np.uint64((1 << 18) - 1)


class PassageHasher:
    """Hashes of all strings of a given length in a text, by differences of a running sum.

    A text is an array of bytes, or of the hashes of its words.
    """

    def __init__(self, passage: int):
        size = _BLOCK + passage
        base = odd_numbers(17, 1)[0]
        inverse = np.uint64(pow(int(base), -1, 1 << 64))
        self.powers = np.multiply.accumulate(np.full(size, base, np.uint64))
        self.inverses = np.multiply.accumulate(np.full(size, inverse, np.uint64))
        self.codes = odd_numbers(19, 256)

    def sums(self, data: np.ndarray) -> np.ndarray:
        out = np.zeros(len(data) + 1, np.uint64)
        codes = self.codes[data] if data.dtype == np.uint8 else data
        np.cumsum(codes * self.powers[:len(data)], out=out[1:])
        return out

    def between(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((sums[end] - sums[start]) * self.inverses[start])

    def all(self, sums: np.ndarray, length: int) -> np.ndarray:
        count = len(sums) - length
        return mix((sums[length:] - sums[:-length]) * self.inverses[:count])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _units(text: bytes) -> Iterator[tuple[bool, np.ndarray]]:
    """The text as bytes, and as words."""
    yield False, np.frombuffer(text, np.uint8)
    yield True, word_hashes(text.split())


def _runs(passages: tuple[int, int], samples: tuple[int, int]):
    """Runs of windows with one representative: row, words (or bytes), start, windows, sample, content."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = PassageHasher(max(passages))
        for batch in batches:
            parts = []
            for row, text in enumerate(texts_of(batch)):
                for words, data in _units(text):
                    passage, sample = passages[words], samples[words]
                    for block in range(0, len(data) - passage + 1, _BLOCK):
                        sums = hasher.sums(data[block:block + _BLOCK + passage - 1])
                        hashes = hasher.all(sums, sample)
                        # The low bits hold the place, so that of equal strings the first counts.
                        place = np.arange(len(hashes), dtype=np.uint64)
                        low = _sliding_minimum((hashes & ~_PLACE) | place, passage - sample + 1) & _PLACE
                        first = np.flatnonzero(np.concatenate(([True], low[1:] != low[:-1])))
                        last = np.append(first[1:], len(low))
                        whole = hasher.between(sums, first, last + passage - 1) + (last - first).astype(np.uint64)
                        parts.append((np.full(len(first), row), np.full(len(first), words), first + block, last - first,
                                      hashes[low[first]].view(np.int64), whole.view(np.int64)))
            rows, words, *columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.empty(0, np.int64)] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(rows)), pa.array(words.astype(bool)), pa.array(columns[0].astype(np.int64)),
                 pa.array(columns[1].astype(np.int32)), pa.array(columns[2]), pa.array(columns[3])],
                ["row", "words", "start", "windows", "sample", "content"])
    return run


def _windows(passages: tuple[int, int]):
    """Hash single windows of the open runs; windows repeated inside a text are told apart at once.

    Yields (row, words, start, window): a window to compare with other texts;
    and with ``inside`` set, one that its own text repeats.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = PassageHasher(max(passages))
        for batch in batches:
            spans = [[sorted((s["start"], s["windows"]) for s in found or []) for found in batch.column(c).to_pylist()] for c in ("open", "word_open")]
            ids = batch.column("row")
            for row, text in enumerate(texts_of(batch)):
                if not (spans[0][row] or spans[1][row]):
                    continue
                for words, data in _units(text):
                    if not spans[words][row]:
                        continue
                    passage, found, places = passages[words], [], []
                    for start, count in spans[words][row]:
                        sums = hasher.sums(data[start:start + count + passage - 1])
                        found.append(hasher.all(sums, passage))
                        places.append(np.arange(start, start + count))
                    hashes, places = np.concatenate(found), np.concatenate(places)
                    _, first, back, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
                    inside = times[back] > 1
                    witness = np.zeros(len(hashes), bool)
                    witness[first] = True
                    pick = inside | witness
                    size = int(pick.sum())
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(np.full(size, row))), pa.array(np.full(size, words)), pa.array(places[pick]),
                         pa.array(hashes[pick].view(np.int64)), pa.array(witness[pick]), pa.array(inside[pick])],
                        ["row", "words", "start", "window", "witness", "inside"])
    return run


def _covered(runs: list[dict] | None, singles: list[int] | None, passage: int, size: int | None = None) -> np.ndarray:
    """Which places of a text lie in repeated windows."""
    first = np.array([r["start"] for r in runs or []] + (singles or []), np.int64)
    end = first + np.array([r["windows"] for r in runs or []] + [1] * len(singles or []), np.int64) + passage - 1
    change = np.zeros((end.max(initial=0) if size is None else size) + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, end, -1)
    return np.cumsum(change[:-1]) > 0


def _removed(passages: tuple[int, int]):
    """Cut the repeated windows of bytes out of each text, and count the words in those of words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(*[batch.column(c).to_pylist() for c in ("full", "single", "word_full", "word_single")])
            rows, kept = [], []
            for text, (runs, singles, word_runs, word_singles) in zip(texts_of(batch), found):
                data = np.frombuffer(text, np.uint8)
                gone = _covered(runs, singles, passages[0], len(data))
                rest = data[~gone].tobytes()
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
                repeated = int(_covered(word_runs, word_singles, passages[1]).sum())
                rows.append((len(data), int(gone.sum()), spans, hashlib.sha256(rest).hexdigest(), repeated))
                kept.append(rest)
            size, removed, spans, digests, repeated = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                 pa.array(digests, pa.string()), pa.array(repeated, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "n_repeated_words", "kept"])
    return run


def without_repeated_passages(documents: DataFrame, passage: int = PASSAGE_BYTES, sample: int = SAMPLE_BYTES,
                              passage_words: int = PASSAGE_WORDS, sample_words: int = SAMPLE_WORDS) -> DataFrame:
    """Remove bytes covered by a ``passage``-byte string that also starts elsewhere.

    Elsewhere means any other place of any text, the same text included.
    Returns doc_id, n_bytes, n_removed, n_spans (removed runs), kept_sha256,
    n_repeated_words and kept (the bytes left; a cut can fall inside a
    character).  n_repeated_words counts the words of the whole text that are
    covered by ``passage_words`` words which also follow each other elsewhere,
    whatever space is between them; they are not removed for that.  A missing
    text is empty.  Repeated rows are separate texts that repeat each other.
    """
    passages = (passage, passage_words)
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("row"))
    runs = rows.select("row", "text").mapInArrow(_runs(passages, (sample, sample_words)),
                                                 "row long, words boolean, start long, windows int, sample long, content long")
    seen = runs.groupBy("sample").count().where("count > 1").select("sample")
    runs = stored(runs.join(seen, "sample"), "runs")
    discard()

    same = runs.groupBy("sample", "content").agg(F.count("*").alias("copies"), F.min(F.struct("row", "start")).alias("first"))
    variants = same.groupBy("sample").agg(F.count("*").alias("variants"))
    judged = runs.join(same, ["sample", "content"]).join(variants, "sample")
    # Of runs with the same content one takes part in the comparison of single windows.
    speaks = (F.col("variants") > 1) & (F.col("first") == F.struct("row", "start"))
    span = F.struct("start", "windows")
    kinds = {"full": ~F.col("words") & (F.col("copies") > 1), "open": ~F.col("words") & speaks,
             "word_full": F.col("words") & (F.col("copies") > 1), "word_open": F.col("words") & speaks}
    marks = stored(judged.where((F.col("copies") > 1) | speaks).groupBy("row").agg(
        *[F.collect_set(F.when(chosen, span)).alias(kind) for kind, chosen in kinds.items()]), "marks")
    # What the comparison took on disk is free before the texts are moved.
    discard(runs)
    # Texts with nothing to compare are finished here and not moved again.
    marked = rows.join(marks, "row", "left")
    clean = F.col("full").isNull()
    marked = stored(marked.select(
        "doc_id", "row", *kinds, clean.alias("clean"),
        F.octet_length("text").cast("long").alias("n_bytes"), F.when(clean, F.sha2("text", 256)).alias("kept_sha256"),
        "text"), "marked")
    discard(marks)

    suspects = marked.where("not clean")
    windows = stored(suspects.select("row", "text", "open", "word_open").mapInArrow(
        _windows(passages), "row long, words boolean, start long, window long, witness boolean, inside boolean"), "windows")
    common = windows.where("witness").groupBy("window").count().where("count > 1").select("window")
    found = windows.where("inside").select("row", "words", "start").union(
        windows.where("witness and not inside").join(common, "window").select("row", "words", "start"))
    singles = stored(found.groupBy("row").agg(F.collect_set(F.when(~F.col("words"), F.col("start"))).alias("single"),
                                              F.collect_set(F.when(F.col("words"), F.col("start"))).alias("word_single")), "singles")
    discard(windows)
    cut = suspects.select("doc_id", "row", "text", "full", "word_full").join(singles, "row", "left").mapInArrow(
        _removed(passages), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, n_repeated_words long, kept binary")
    none = F.lit(0).cast("long")
    whole = marked.where("clean").select("doc_id", "n_bytes", none.alias("n_removed"), none.alias("n_spans"), "kept_sha256",
                                         none.alias("n_repeated_words"), F.encode("text", "UTF-8").alias("kept"))
    return whole.union(cut)


def repeated_passages(spark, folder: str) -> DataFrame:
    """What is left of the ``documents`` table in ``folder`` without repeated passages."""
    return without_repeated_passages(read_documents(spark, folder)).drop("kept")

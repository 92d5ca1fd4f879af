"""Pack tokenized documents into sequences of fixed length with little waste.

Only the number of pieces of each length matters for a packing, and there are
no more lengths than a sequence has places.  So the plan is made from that
histogram: for the longest piece left, look up one, two or three lengths that
fill its gap exactly, use the combination as often as its lengths last, and
fall back to the best fit where nothing is exact.  Pieces are then numbered
within their length in parallel and each number has its place in the plan.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import read_documents, running_total, stored, texts_of

SEQUENCE_TOKENS = 4096
END_ID = 1
# Entries of the word cache of a Python worker, some 200 bytes each.
CACHED_WORDS = 1_000_000
_BUCKET_BITS = 10


class WordTokenizer:
    """Encodes text word by word, keeping the ids of words seen before.

    For vocabularies that never join characters across white space and mark
    the end of each run of letters with ``</w>``.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]

    def _learn(self, words: set[bytes]) -> None:
        """Encode new words; runs of letters go together in one call."""
        ends = {mark: self._ids([mark.decode()])[0] for mark in (b".", b",")}
        plain, tailed, other = set(), [], []
        for word in words:
            stem = word[:-1] if word[-1:] in ends else word
            if stem and stem.decode().isalpha():
                if stem not in self.known:
                    plain.add(stem)
                if stem is not word:
                    tailed.append((word, stem, ends[word[-1:]]))
            else:
                other.append(word)
        stems = list(plain)
        if stems:
            ids = np.frombuffer(self._ids([b" ".join(stems).decode()])[0], "<u4")
            stops = np.flatnonzero(self.closes[ids]) + 1
            if len(stops) == len(stems):
                raw, start = ids.tobytes(), 0
                for stem, stop in zip(stems, (4 * stops).tolist()):
                    self.known[stem] = raw[start:stop]
                    start = stop
            else:
                self.known.update(zip(stems, self._ids([s.decode() for s in stems])))
        for word, stem, end in tailed:
            self.known[word] = self.known[stem] + end
        self.known.update(zip(other, self._ids([w.decode() for w in other])))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each UTF-8 text as little-endian unsigned 32-bit numbers."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        look, found, new = self.known.get, [], set()
        for text in texts:
            # A text that may spell a special token is encoded in one piece.
            words = None if b"<|" in text else text.lower().split()
            ids = [self._ids([text.decode()])[0]] if words is None else list(map(look, words))
            if None in ids:
                new.update(word for word, known in zip(words, ids) if known is None)
            found.append((words, ids))
        if new:
            self._learn(new)
        return [b"".join(map(self.known.__getitem__, words) if None in ids else ids) for words, ids in found]


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def _groups(texts: Iterator[bytes], most_bytes: int = 1 << 20) -> Iterator[list[bytes]]:
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= most_bytes:
            yield group
            group, size = [], 0
    if group:
        yield group


def tokenized_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS,
                     end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Token ids of each document, cut into pieces of at most ``capacity``.

    Returns doc_id, piece, start, length, ids_crc32 and, if asked for, ids.
    A missing text is empty and yields the end id alone.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        for batch in batches:
            done = 0
            for group in _groups(texts_of(batch)):
                rows, cut = [], []
                for row, ids in enumerate(tokenizer.encode(group), done):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start:start + 4 * capacity]
                        rows.append((row, piece, start // 4, len(part) // 4, zlib.crc32(part)))
                        if with_ids:
                            cut.append(np.frombuffer(part, "<u4").astype(np.int32))
                done += len(group)
                row, piece, start, length, crc = np.array(rows, np.int64).T
                columns = [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                           pa.array(length), pa.array(crc)] + ([pa.array(cut, pa.list_(pa.int32()))] if with_ids else [])
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return documents.select("doc_id", "text").mapInArrow(pieces, schema)


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths, each with how many sequences use it.

    ``counts[n]`` pieces have length n; the capacity is the last index.
    Every step uses up a length or the longest piece, so the plan's size is
    bounded by the capacity, whatever the number of pieces.
    """
    counts, capacity, plan = counts.copy(), len(counts) - 1, []

    def use(lengths: list[int]) -> bool:
        need = {n: lengths.count(n) for n in lengths}
        times = min(int(counts[n]) // k for n, k in need.items())
        if times:
            plan.append((tuple(lengths), times))
            for n, k in need.items():
                counts[n] -= times * k
        return times > 0

    def pair(total: int, most: int) -> tuple[int, int] | None:
        """The most uneven two lengths left with this sum, none above ``most``."""
        high = np.arange(min(total - 1, most), (total - 1) // 2, -1)
        fits = high[(counts[high] > 0) & (counts[total - high] > (high * 2 == total))] if len(high) else high
        return (int(fits[0]), total - int(fits[0])) if len(fits) else None

    for longest in range(capacity, 0, -1):
        gap = capacity - longest
        while counts[longest]:
            if not gap:
                use([longest])
                continue
            if gap <= longest and counts[gap] > (gap == longest) and use([longest, gap]):
                continue
            if (two := pair(gap, longest)) and use([longest, *two]):
                continue
            exact = False
            for first in (np.flatnonzero(counts[1:min(gap - 1, longest + 1)]) + 1)[::-1]:
                if (two := pair(gap - int(first), int(first))) and (exact := use([longest, int(first), *two])):
                    break
            if exact:
                continue
            # No exact filling is left: add the longest piece that fits, again and again.
            lengths, room = [longest], gap
            counts[longest] -= 1
            taken = [longest]
            while room and len(fits := np.flatnonzero(counts[1:room + 1])):
                best = int(fits[-1]) + 1
                lengths.append(best)
                taken.append(best)
                counts[best] -= 1
                room -= best
            for n in taken:
                counts[n] += 1
            use(lengths)
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first number, end, sequence of the first, offset) for each slot of the plan."""
    rows, used, sequence = [], {}, 0
    for lengths, times in plan:
        offset = 0
        for n in lengths:
            first = used.get(n, 0)
            rows.append((n, first, first + times, sequence, offset))
            used[n] = first + times
            offset += n
        sequence += times
    return rows


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to pieces of known length."""
    spark = pieces.sparkSession
    counts = np.zeros(capacity + 1, np.int64)
    # One row for each length at most.
    for length, count in pieces.groupBy("length").count().collect():
        counts[length] = count
    places = spark.createDataFrame(_places(plan_sequences(counts)),
                                   "_length long, _first long, _end long, _sequence long, offset long")
    hashed = F.xxhash64("doc_id", "piece")
    numbered = running_total(
        pieces.withColumns({"_one": F.lit(1), "_hash": hashed, "_part": F.shiftright(hashed, 64 - _BUCKET_BITS)}),
        "length", "_part", [F.col("_hash"), F.col("doc_id"), F.col("piece")], "_one", "_number")
    inside = (F.col("length") == F.col("_length")) & (F.col("_number") >= F.col("_first")) & (F.col("_number") < F.col("_end"))
    placed = numbered.join(F.broadcast(places), inside)
    return placed.select(*pieces.columns, (F.col("_sequence") + F.col("_number") - F.col("_first")).alias("sequence_id"), "offset")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(documents: DataFrame, tokenizer_file: str | None = None, capacity: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Tokenize documents and pack them into sequences of ``capacity`` tokens.

    One row per piece: doc_id, piece, start, length, ids_crc32, (ids,)
    sequence_id and offset.  Only documents longer than a sequence are cut.
    Rows that repeat a doc_id are packed as often as they come.
    """
    pieces = tokenized_pieces(documents, tokenizer_file or default_tokenizer(), capacity, end_id, with_ids)
    return pack_pieces(stored(pieces, "pieces"), capacity)


def packed_sequences(spark, folder: str) -> DataFrame:
    """Packing of the ``documents`` table in ``folder``."""
    return pack_documents(read_documents(spark, folder))

"""Packing token sequences of bounded length without padding.

Only the number of pieces of each length reaches the driver (one row per
length).  There, whole groups of sequences with the same make-up are planned at
once; each piece then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmetrics.llm.storage import stored

# How byte_bpe_50k splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Taken whole wherever a text contains it.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
# Longer runs of white space exceed the stack of the expression above.
_LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")
PIECES = ("doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
          "part int, nth bigint")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a ``.tiktoken`` file."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a text, also of one with very long white space.

    All of such a run is one piece, but for the last character where more text follows.
    """
    ids, at = [], 0
    for blank in _LONG_BLANK.finditer(text):
        end = blank.end() - (blank.end() < len(text))
        ids += encoding.encode(text[at:blank.start()], allowed_special="all")
        ids += encoding._encode_single_piece(text[blank.start():end])
        at = end
    return ids + encoding.encode(text[at:], allowed_special="all") if at else encoding.encode(text, allowed_special="all")


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Tokens of every text plus an end id, cut where they exceed the capacity.

    Cuts leave full pieces and, in front, a first piece with the rest.  ``part``
    and ``nth`` number the pieces of one length within a task.
    """
    sent = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, seen, part = None, Counter(), TaskContext.get().partitionId()
        for batch in batches:
            encoding = encoding or encoder(sent.value)
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.array([*encode(encoding, text or ""), end_id], "<u4")
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes()),
                                 part, seen[end - start]))
                    seen[end - start] += 1
                    start = end
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=[c.split()[0] for c in PIECES.split(", ")])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, PIECES)


class _Stock:
    """Pieces left of each length, with the available lengths as the bits of a number."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.left = capacity, [0] * (capacity + 1)
        self.bits = self.mirror = 0
        for length, n in counts.items():
            self.add(length, n)

    def add(self, length: int, n: int) -> None:
        """Put n pieces in, or take -n out."""
        had, self.left[length] = self.left[length] > 0, self.left[length] + n
        if had != (self.left[length] > 0):
            self.bits ^= 1 << length
            self.mirror ^= 1 << (self.capacity - length)

    def longest(self, gap: int) -> int:
        """The longest available length within the gap, or 0."""
        return max((self.bits & ((2 << gap) - 1)).bit_length() - 1, 0)

    def pair(self, gap: int) -> tuple[int, ...]:
        """Two available lengths that add up to the gap, or nothing."""
        fits = self.bits & (self.mirror >> (self.capacity - gap))
        if gap % 2 == 0 and self.left[gap // 2] == 1:
            fits &= ~(1 << gap // 2)
        longer = fits.bit_length() - 1
        return (longer, gap - longer) if fits else ()

    def exact(self, gap: int) -> tuple[int, ...]:
        """One to three available lengths that add up to the gap, or nothing."""
        if self.left[gap]:
            return (gap,)
        if pair := self.pair(gap):
            return pair
        first = self.longest(gap - 1)
        while first:
            self.add(first, -1)
            pair = self.pair(gap - first)
            self.add(first, 1)
            if pair:
                return (first, *pair)
            first = self.longest(first - 1)
        return ()


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Make-ups of sequences and how often each is used, for so many pieces of each length.

    The longest piece left opens a sequence.  Its gap is looked up among the
    single lengths, the pairs and the triples that are still available and fill
    it exactly; failing that, the longest piece that fits goes in and the rest of
    the gap is looked up again.  A make-up is repeated while its pieces last.
    """
    stock, plan = _Stock(counts, capacity), []
    while opening := stock.longest(capacity):
        used, gap = [opening], capacity - opening
        stock.add(opening, -1)
        while gap:
            longest = stock.longest(gap)
            fill = stock.exact(gap) or ((longest,) if longest else ())
            if not fill:
                break
            for length in fill:
                stock.add(length, -1)
            used += fill
            gap -= sum(fill)
        each = Counter(used)
        more = min(stock.left[length] // n for length, n in each.items())
        for length, n in each.items():
            stock.add(length, -more * n)
        plan.append((tuple(used), 1 + more))
    return plan


def pack(docs: DataFrame, ranks_path: str | None = None, capacity: int = 2048) -> DataFrame:
    """Pack all texts into as few sequences of at most ``capacity`` tokens as possible.

    ``ranks_path`` is a ``.tiktoken`` file, by default byte_bpe_50k in
    ``TOKENIZER_DIR``.  Returns one row per piece: ``doc_id, piece, start, length,
    ids_crc32`` (of the ids as little-endian 32-bit numbers), ``sequence_id`` and
    ``offset``.  Null and empty texts hold the end id alone; repeated rows are
    packed as often as they occur; no rows give no sequences.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = stored(token_pieces(docs, path, capacity))
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    totals = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    # For each length: from which rank on its pieces go to which sequence, and where in it.
    places: dict[int, list[tuple[int, int, int]]] = {length: [] for length in totals}
    used, sequence = Counter(), 0
    for lengths, times in plan_sequences(totals, capacity):
        at = 0
        for length in lengths:
            places[length].append((used[length], sequence, at))
            used[length] += times
            at += length
        sequence += times
    sent = docs.sparkSession.sparkContext.broadcast({k: np.array(v).T for k, v in places.items()})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("rank").to_numpy()
            out = np.zeros((2, len(rank)), np.int64)
            order = np.argsort(length, kind="stable")
            for same in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(order) else []:
                first, to, at = sent.value[int(length[same[0]])]
                k = np.searchsorted(first, rank[same], side="right") - 1
                out[:, same] = to[k] + rank[same] - first[k], at[k]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(out[0]), pa.array(out[1])],
                                             names=[*batch.schema.names[:5], "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    ranked = pieces.join(bases, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("base") + F.col("nth")).alias("rank"))
    return ranked.mapInArrow(place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
                                    "sequence_id bigint, offset bigint")

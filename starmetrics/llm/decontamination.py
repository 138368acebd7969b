"""Benchmark passages in training text: find them, and take them out.

Every window of ``n`` consecutive words of a benchmark item (a shorter item is
one window) goes into a hash set that is sent to all tasks; the documents are
scanned once and never shuffled.  A hit is verified word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.llm.batches import joined, list_array, plainly_named, utf8
from starmetrics.llm.hashing import byte_values, window_hashes, word_hashes
from starmetrics.llm.storage import stored

_LETTERS = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
WORDS = byte_values(_LETTERS)
_FILTER_BITS = 20


class BenchmarkIndex:
    """Windows of all benchmark items, sorted by hash, with the words behind them."""

    def __init__(self, items: list[tuple[int, str | None]], n: int):
        hashes, places, lengths, owners, words, at = [], [], [], [], [], 0
        for item_id, text in items:
            _, _, w = word_hashes(np.frombuffer((text or "").encode(), np.uint8), WORDS)
            if item_id is None or not len(w):
                continue
            size = min(n, len(w))
            found = window_hashes(w, size)
            hashes.append(found)
            places.append(np.arange(len(found)) + at)
            lengths.append(np.full(len(found), size))
            owners.append(np.full(len(found), item_id, np.int64))
            words.append(w)
            at += len(w)
        joined_up = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
        order = np.argsort(h := joined_up(hashes, np.uint64), kind="stable")
        self.hashes, self.places = h[order], joined_up(places, np.int64)[order]
        self.lengths, self.owners = joined_up(lengths, np.int64)[order], joined_up(owners, np.int64)[order]
        self.words = joined_up(words, np.uint64)
        self.sizes = np.unique(self.lengths).tolist()
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def hits(self, words: np.ndarray, text_of: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, number of words and item of every window found in the texts' words."""
        found = []
        for size in self.sizes:
            h = window_hashes(words, size)
            at = np.flatnonzero(self.filter[h >> np.uint64(64 - _FILTER_BITS)])
            at = at[text_of[at] == text_of[at + size - 1]]
            low = np.searchsorted(self.hashes, h[at])
            many = np.searchsorted(self.hashes, h[at], side="right") - low
            entry = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
            at = np.repeat(at, many)
            same = self.lengths[entry] == size
            for k in range(size):
                same[same] = words[at[same] + k] == self.words[self.places[entry[same]] + k]
            found.append((at[same], np.full(same.sum(), size), self.owners[entry[same]]))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(np.concatenate(x) for x in zip(*found))


def benchmark_parts(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """The benchmark in parts with at most ``max_bytes`` of text, as far as single items allow."""
    length = F.sum(F.octet_length("text"))
    size = benchmark.agg(length).first()[0] or 0
    if size <= max_bytes:
        return [benchmark]
    bucket = F.pmod(F.xxhash64("item_id", "text"), F.lit(16 * (size // max_bytes + 1)))
    parts, room = [], -1
    for number, n in benchmark.groupBy(bucket.alias("bucket")).agg(F.coalesce(length, F.lit(0))).collect():
        if n > room:
            parts.append([])
            room = max_bytes
        parts[-1].append(number)
        room -= n
    return [benchmark.where(bucket.isin(part)) for part in parts]


def benchmark_index(benchmark: DataFrame, n: int) -> BenchmarkIndex:
    return BenchmarkIndex([(r[0], r[1]) for r in benchmark.select("item_id", "text").collect()], n)


class KnownHits:
    """Hits found earlier: for each text, the first word, number of words and item of every window in a row."""

    def __init__(self, rows: list[list[int] | None]):
        self.rows, self.done = rows, 0

    def hits(self, words: np.ndarray, text_of: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = [np.zeros((0, 3), np.int64)]
        for i, row in enumerate(self.rows[self.done:self.done + texts]):
            if row:
                found.append(np.array(row, np.int64).reshape(-1, 3) + [np.searchsorted(text_of, i), 0, 0])
        self.done += texts
        return tuple(np.concatenate(found).T)


def _with_hits(docs: DataFrame, benchmark: DataFrame, n: int, max_bytes: int) -> tuple[DataFrame, Callable]:
    """The documents, and what gives the hits in a batch of them.

    A benchmark above ``max_bytes`` is searched part by part, so that tasks hold
    one part at a time; its hits are then joined to the documents by text.
    """
    context = docs.sparkSession.sparkContext
    parts = benchmark_parts(benchmark, max_bytes)
    if len(parts) == 1:
        sent = context.broadcast(benchmark_index(parts[0], n))
        return docs, lambda batch: sent.value
    key = F.xxhash64("text").alias("_key")
    found = []
    for part in parts:
        sent = context.broadcast(benchmark_index(part, n))
        found.append(stored(docs.select(key, "text").mapInArrow(_search(sent), "_key bigint, _hits array<bigint>")
                            .dropDuplicates(["_key"])))
        sent.unpersist()
    hits = reduce(DataFrame.union, found).groupBy("_key").agg(F.flatten(F.collect_list("_hits")).alias("_hits"))
    return (docs.select("*", key).join(hits, "_key", "left").select(*docs.columns, "_hits"),
            lambda batch: KnownHits(batch.column("_hits").to_pylist()))


def _search(sent: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Key and hits, as KnownHits takes them, of the texts with any."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows = batch.column(0).to_pylist(), {}
            for first, offsets, buffer in joined(utf8(batch.column(1))):
                starts, _, words = word_hashes(buffer, WORDS)
                text_of = np.searchsorted(offsets, starts, side="right") - 1
                for at, size, item in zip(*(x.tolist() for x in sent.value.hits(words, text_of, len(offsets) - 1))):
                    text = int(text_of[at])
                    rows.setdefault(first + text, []).extend((at - int(np.searchsorted(text_of, text)), size, item))
            yield pa.RecordBatch.from_arrays([pa.array([keys[i] for i in rows], pa.int64()),
                                              pa.array(list(rows.values()), pa.list_(pa.int64()))], names=["_key", "_hits"])

    return search


def _scan(texts: list[bytes], index: BenchmarkIndex | KnownHits) -> Iterator[tuple]:
    """For each run of texts: number of words, hit words, items, and hit byte spans of each text."""
    for _, offsets, buffer in joined(texts):
        starts, ends, words = word_hashes(buffer, WORDS)
        text_of = np.searchsorted(offsets, starts, side="right") - 1
        k = len(offsets) - 1
        at, size, item = index.hits(words, text_of, k)
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, at, 1)
        np.add.at(depth, at + size, -1)
        hit = np.cumsum(depth[:-1]) > 0
        # Spans run from the first to the last word of neighbouring hit words of one text.
        same = np.r_[False, hit[1:] & hit[:-1] & (text_of[1:] == text_of[:-1])] if len(hit) else hit
        first = np.flatnonzero(hit & ~same)
        last = np.flatnonzero(hit & ~np.r_[same[1:], False]) if len(hit) else first
        owners = np.unique(np.stack([text_of[at], item]), axis=1) if len(at) else np.zeros((2, 0), np.int64)
        yield (offsets, np.bincount(text_of, minlength=k), np.bincount(text_of[hit], minlength=k),
               owners, text_of[first], starts[first], ends[last])


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, n: int = 10,
                        id_col: str = "doc_id", max_bytes: int = 64 << 20) -> DataFrame:
    """Words of each document that occur in benchmark windows.

    Words are runs of digits, letters a-z (after lower-casing A-Z) and
    non-ASCII characters.  Returns one row per input row: the id, ``n_words``,
    ``n_hit`` (words inside any window) and ``items`` (sorted ids of the items
    with a window in the text).  Null and empty texts have no words; benchmark
    items without an id or words are ignored; an empty benchmark hits nothing.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    searched, index = _with_hits(docs.select(id_col, "text"), benchmark, n, max_bytes)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = list(_scan(utf8(batch.column(1)), index(batch)))
            if not runs:
                continue
            per_text = [np.bincount(r[3][0], minlength=len(r[1])) for r in runs]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.concatenate([r[1] for r in runs])),
                pa.array(np.concatenate([r[2] for r in runs])),
                list_array(np.concatenate([r[3][1] for r in runs]), np.concatenate(per_text)),
            ], names=[id_col, "n_words", "n_hit", "items"])

    return searched.mapInArrow(
        scan, f"`{id_col}` {kind}, n_words bigint, n_hit bigint, items array<bigint>")


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, n: int = 10, max_bytes: int = 64 << 20,
                          drop_documents: bool = False) -> DataFrame:
    """The documents without benchmark passages, in their own columns.

    Each span of hit words is cut out of ``text`` (and ``n_chars``, where there
    is such a column, counts the rest); with ``drop_documents`` a document with
    any hit goes as a whole.  Other documents stay as they are, nulls included.
    """
    given, docs = docs.columns, plainly_named(docs)
    searched, index = _with_hits(docs, benchmark, n, max_bytes)
    names = docs.columns

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, batch = index(batch), batch.select(names)
            at = batch.schema.names.index("text")
            texts, cut = utf8(batch.column(at)), {}
            first = 0
            for offsets, _, _, _, owner, starts, ends in _scan(texts, known):
                for i, s, e in zip(owner.tolist(), starts.tolist(), ends.tolist()):
                    cut.setdefault(first + i, []).append((s - int(offsets[i]), e - int(offsets[i])))
                first += len(offsets) - 1
            if cut and drop_documents:
                batch = batch.filter(pa.array([i not in cut for i in range(len(texts))]))
            elif cut:
                batch = with_texts(batch, {i: without_spans(texts[i], spans) for i, spans in cut.items()})
            yield batch

    return searched.mapInArrow(clean, docs.schema).toDF(*given)


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the given byte spans, which are in order and do not overlap."""
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]])


def with_texts(batch: pa.RecordBatch, changed: dict[int, bytes]) -> pa.RecordBatch:
    """The batch with the texts of some rows replaced, and their n_chars counted anew."""
    columns = dict(zip(batch.schema.names, batch.columns))
    new = {i: t.decode("utf-8", "ignore") for i, t in changed.items()}
    for name, value in (("text", lambda t: t), ("n_chars", len)):
        if name in columns:
            old = columns[name].to_pylist()
            for i, t in new.items():
                old[i] = value(t)
            columns[name] = pa.array(old, columns[name].type)
    return pa.RecordBatch.from_arrays(list(columns.values()), schema=batch.schema)

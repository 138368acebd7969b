"""Passages that occur more than once in a corpus, found by prefix doubling.

A string of ``length`` bytes is repeated if it also starts at an earlier place (a
smaller document id, or further left in the same document).  Equal strings get
equal ranks, and Spark sorts places by pairs of ranks while the ranked prefixes
grow in rounds up to the full length:

* Of all places in a window of ``length`` bytes, only the one whose prefix has
  the least hash stands for it, so equal windows pick the same place.  Neighbouring
  windows mostly share their place and travel as one row.
* Windows whose prefix occurs nowhere else are unique and leave.  Where all bytes
  of neighbouring windows are equal as well, all places but the first are repeats.
* The rest goes to the next round, with a longer prefix.

Ranks are 64-bit hashes, so tasks assign them without talking to each other.
Each task settles what it can among its own rows; at most one row of a common
prefix leaves a batch open, however many documents share it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.llm.batches import joined, plainly_named, utf8
from starmetrics.llm.decontamination import with_texts, without_spans
from starmetrics.llm.hashing import rolling_hashes, span_hashes
from starmetrics.llm.storage import stored

_PIECE = 1 << 18
_LOW = np.uint64(0xFFFFFFFF)
OPEN, SHARED, CHECK, REPEAT = range(4)


def _pieces(regions: Iterable[tuple[int, int, bytes]], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Regions of documents, as (document id, start, bytes), joined into buffers.

    Longer ones come in pieces that overlap by length - 1 bytes.  Yields the
    document id and the start of every piece, the pieces' offsets in the buffer,
    and the buffer.
    """
    owners, bases, parts = [], [], []
    for doc, start, text in regions:
        for base in range(0, max(len(text) - length + 1, 0), _PIECE):
            owners.append(doc)
            bases.append(start + base)
            parts.append(text[base:base + _PIECE + length - 1])
    owners, bases = np.array(owners, np.int64), np.array(bases, np.int64)
    for first, offsets, buffer in joined(parts):
        yield owners[first:first + len(offsets) - 1], bases[first:first + len(offsets) - 1], offsets, buffer


def _contexts(offsets: np.ndarray, buffer: np.ndarray, length: int, prefix: int) -> tuple[np.ndarray, ...]:
    """Windows that are represented by the same place, as one row each.

    Returns the rank of that place's prefix, the rank of all bytes the windows
    cover, the first window, how many follow it, and the piece they lie in.
    """
    hashes, sums = rolling_hashes(buffer, prefix)
    least = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64)
    have, want = 1, length - prefix + 1
    while have < want:
        step = min(have, want - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    place = (least & _LOW).astype(np.int64)
    ends = np.repeat(offsets[1:] - 1, np.diff(offsets))[:len(place)]
    inside = np.arange(len(place)) + length <= ends
    edges = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (inside[1:] != inside[:-1])])
    follow = np.diff(np.r_[edges, len(place)]) - 1
    edges, follow = edges[inside[edges]], follow[inside[edges]]
    return (hashes[place[edges]], span_hashes(sums, edges, edges + follow + length), edges, follow,
            np.searchsorted(offsets, edges, side="right") - 1)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Rows that differ from the row before in any column."""
    out = np.zeros(len(columns[0]), bool)
    out[:1] = True
    for c in columns:
        out[1:] |= c[1:] != c[:-1]
    return out


def _settle(rank, span, doc, start, state) -> np.ndarray:
    """New states of sorted rows, with all rows of a rank at hand; -1 for rows that need nothing more.

    The first place of equal surroundings is open to be checked against others
    with the same prefix, if there are any; the other places are repeats.  The
    same place twice is a repeated input row, not a repeat.
    """
    new_rank, new_span = _changes(rank), _changes(rank, span)
    group = np.cumsum(new_rank) - 1
    several = np.bincount(group, new_span) + np.bincount(group, state == SHARED) > 1
    heads = np.maximum.accumulate(np.where(new_span, np.arange(len(rank)), 0))
    same_place = (doc == doc[heads]) & (start == start[heads])
    return np.where(new_span, np.where(several[group], CHECK, -1), np.where(same_place, -1, REPEAT)).astype(np.int8)


def _combine(rank, span, doc, start) -> tuple[np.ndarray, np.ndarray]:
    """Settle rows of one batch among themselves; one row of each rank stays open.

    Returns the rows that matter further, in order, and their states.
    """
    order = np.lexsort((start, doc, span, rank))
    rank = rank[order]
    state = _settle(rank, span[order], doc[order], start[order], np.zeros(len(rank), np.int8))
    state = np.where(_changes(rank), np.where(state == CHECK, SHARED, OPEN), state)
    return order[state >= 0], state[state >= 0]


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows, cut only where the first column changes."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        edges = np.flatnonzero(_changes(table.column(0).to_numpy()))
        cut = int(edges[-1]) if len(edges) else 0
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut)
    if held is not None and held.num_rows:
        yield held


_ROW = "rank bigint, span bigint, doc_id bigint, start bigint, follow int, state tinyint, bytes binary"
_FOUND = "doc_id bigint, start bigint, follow int, state tinyint, bytes binary"


def _rank(regions: Iterable[tuple[int, int, bytes]], length: int, prefix: int,
          with_bytes: bool) -> Iterator[pa.RecordBatch]:
    """Rows of a batch's regions for one round, settled among themselves."""
    found, buffers = [], []
    for number, (owners, bases, offsets, buffer) in enumerate(_pieces(regions, length)):
        rank, span, at, follow, piece = _contexts(offsets, buffer, length, prefix)
        found.append((rank, span, owners[piece], at - offsets[piece] + bases[piece], follow,
                      np.full(len(at), number), at))
        buffers.append(buffer.tobytes() if with_bytes else b"")
    if not found:
        return
    rank, span, doc, start, follow, number, at = map(np.concatenate, zip(*found))
    order, state = _combine(rank, span, doc, start)
    if with_bytes:
        content = [buffers[n][a:a + f + length] if s != REPEAT else None for n, a, f, s in
                   zip(number[order].tolist(), at[order].tolist(), follow[order].tolist(), state.tolist())]
    else:
        content = pa.nulls(len(order), pa.binary())
    yield pa.RecordBatch.from_arrays(
        [pa.array(rank[order].view(np.int64)), pa.array(span[order].view(np.int64)), pa.array(doc[order]),
         pa.array(start[order]), pa.array(follow[order].astype(np.int32)), pa.array(state.astype(np.int8)),
         pa.array(content, pa.binary())], names=["rank", "span", "doc_id", "start", "follow", "state", "bytes"])


def _by_rank(rows: DataFrame) -> DataFrame:
    """The open rows of one rank together, sorted by rank pair and place."""
    home = F.when(F.col("state") <= SHARED, F.col("rank")).otherwise(F.xxhash64("doc_id", "start"))
    return rows.repartition(home).sortWithinPartitions("rank", "span", "doc_id", "start")


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows brought together by rank, those that are repeats or still to be checked."""
    for table in _whole_groups(batches):
        rank, span, doc, start, _, state = (c.to_numpy() for c in table.columns[:6])
        waiting = state <= SHARED
        new = state.copy()
        new[waiting] = _settle(*(c[waiting] for c in (rank, span, doc, start, state)))
        table = table.set_column(5, "state", pa.array(new)).select(range(2, 7))
        yield from table.filter(pa.array(new >= CHECK)).combine_chunks().to_batches()


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Byte spans of each document that are covered by repeated strings.

    ``docs`` has ``doc_id`` (bigint) and ``text``.  Returns ``doc_id`` and
    ``_spans``, an array of (start, follow): a repeated string starts at ``start``
    and at each of the next ``follow`` bytes.  Documents without repeats have no row.
    """
    prefixes = (length * 2 // 5, length * 7 // 10, length)

    def whole_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            regions = zip(batch.column(0).to_pylist(), [0] * batch.num_rows, utf8(batch.column(1)))
            yield from _rank(regions, length, prefixes[0], False)

    def open_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            regions = ((doc, start, text[start:end]) for doc, text, spans in
                       zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text")), batch.column("_spans"))
                       for start, end in _merged(spans, length, False))
            yield from _rank(regions, length, prefixes[1], True)

    def settled_and_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # In one step: two in a row would keep two Python processes busy for every task.
        for batch in _settled(batches):
            left = batch.filter(pa.array(batch.column("state").to_numpy() == CHECK)).select(["doc_id", "start", "bytes"])
            yield from _rank(zip(*(c.to_pylist() for c in left.columns)), length, prefixes[2], False)

    named = _named(docs)
    first = stored(_by_rank(named.select("doc_id", "text").mapInArrow(whole_texts, _ROW)).mapInArrow(_settled, _FOUND).drop("bytes"))
    regions = _by_document(first.where(F.col("state") == CHECK))
    ranked = _by_rank(named.join(regions, "doc_id").mapInArrow(open_regions, _ROW))
    second = ranked.mapInArrow(_settled, _FOUND)
    third = _by_rank(ranked.mapInArrow(settled_and_open, _ROW)).mapInArrow(_settled, _FOUND)
    repeats = first.unionByName(second.drop("bytes")).unionByName(third.drop("bytes"))
    return _by_document(repeats.where(F.col("state") == REPEAT))


def _named(docs: DataFrame) -> DataFrame:
    """Documents with an id; joining the same rows again lets Spark shuffle them once."""
    return docs.where("doc_id is not null")


def _by_document(found: DataFrame) -> DataFrame:
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "follow")).alias("_spans"))


def _merged(spans: pa.ListScalar, length: int, apart: bool = True) -> list[tuple[int, int]]:
    """Byte spans (start, end) covered by strings of the given length, in order.

    Spans that touch or overlap become one; unless ``apart``, only windows that
    follow each other do, so that no other window slips in.
    """
    if not spans.is_valid:
        return []
    start, follow = (c.to_numpy().astype(np.int64) for c in spans.values.flatten())
    order = np.argsort(start, kind="stable")
    start, last = start[order], np.maximum.accumulate((start + follow)[order])
    new = np.r_[True, start[1:] > last[:-1] + (length if apart else 1)]
    return list(zip(start[new].tolist(), (last[np.r_[new[1:], True]] + length).tolist()))


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """What is left of every document once repeated strings are gone.

    Every byte covered by a string of ``length`` bytes that also starts earlier
    in the corpus is removed.  Returns one row per input row with ``doc_id,
    n_bytes, n_removed, n_spans`` and ``kept_sha256``.  Null texts are empty.  A
    ``doc_id`` names one text: repeated identical rows count as one document and
    do not empty each other; rows without an id keep their text.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, spans in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), batch.column(2)):
                cut = _merged(spans, length)
                kept = without_spans(text, cut)
                rows.append((doc, len(text), len(text) - len(kept), len(cut), hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows)) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:4]),
                                              pa.array(columns[4], pa.string())],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    texts = docs.select("doc_id", "text")
    unnamed = texts.where("doc_id is null").withColumn("_spans", F.lit(None).cast("array<struct<start:bigint,follow:int>>"))
    return (_named(texts).join(repeated_spans(texts, length), "doc_id", "left").union(unnamed)
            .mapInArrow(digest, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"))


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """The documents, in their own columns, with repeated strings cut out of ``text``.

    Cuts keep to whole characters: a character that is cut in part goes.
    """
    names, docs = docs.columns, plainly_named(docs)
    columns = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column("text"))
            changed = {i: without_spans(texts[i], _merged(s, length))
                       for i, s in enumerate(batch.column("_spans")) if s.is_valid}
            yield with_texts(batch.select(columns), changed)

    return (_named(docs).join(repeated_spans(docs, length), "doc_id", "left").mapInArrow(cut, docs.schema)
            .union(docs.where("doc_id is null"))).toDF(*names)

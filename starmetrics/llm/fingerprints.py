"""Lempel-Ziv phrase fingerprints: how alike two texts would compress together.

A text is parsed into phrases, each the shortest run of symbols that is not yet in
the text's own dictionary; a symbol is a piece of a word.  The fingerprint keeps the least hashes of the phrase set;
comparing two of them estimates the share of phrases the texts have in common.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.llm.hashing import rolling_hashes, span_hashes

SIZE = 128
SYMBOL = re.compile(r"\W*\w{1,4}|\W+")
_NOTHING = np.zeros(0, np.uint32)


def _symbols(text: str) -> Iterator[int]:
    """Ends of the symbols of a text: up to four word characters and what stands before them."""
    return accumulate(map(len, SYMBOL.findall(text)))


def _parse(text: str, start: int, symbol_ends: Iterable[int], known: set[str]) -> tuple[list[int], list[str]]:
    """Ends and strings of the phrases completed at the given symbols, the first one begun at ``start``."""
    ends, added = [], []
    for at in symbol_ends:
        if (phrase := text[start:at]) not in known:
            known.add(phrase)
            ends.append(at)
            added.append(phrase)
            start = at
    return ends, added


def _hashes(text: str, ends: list[int]) -> np.ndarray:
    """Hashes of the phrases between the given ends, and of what is left after the last."""
    raw = np.frombuffer(text.encode(), np.uint8)
    cuts = np.array([0, *ends, *([len(text)] if not ends or ends[-1] < len(text) else [])], np.int64)
    if len(raw) > len(text):
        cuts = np.r_[np.flatnonzero((raw & 0xC0) != 0x80), len(raw)][cuts]
    _, sums = rolling_hashes(raw, len(raw) + 1)
    return (span_hashes(sums, cuts[:-1], cuts[1:]) >> np.uint64(32)).astype(np.uint32)


def fingerprint(text: str) -> np.ndarray:
    """The least distinct hashes of the text's phrases; none for an empty text."""
    return np.unique(_hashes(text, _parse(text, 0, _symbols(text), set())[0]))[:SIZE] if text else _NOTHING


def fingerprint_with_tail(text: str, tail: str) -> tuple[str, np.ndarray, np.ndarray]:
    """The text with its end replaced by the tail, and the fingerprints of both.

    The last quarter of the text's characters gives way to as many of the tail's.
    What both texts have in common is parsed once.
    """
    cut = len(text) - len(text) // 4
    edited = text[:cut] + tail[:len(text) - cut]
    if not text or edited == text:
        return edited, (own := fingerprint(text)), own
    known: set[str] = set()
    symbols = list(_symbols(text))
    common = bisect_left(symbols, cut)
    ends, _ = _parse(text, 0, symbols[:common], known)
    start = ends[-1] if ends else 0
    shared = _hashes(text[:start], ends) if ends else _NOTHING
    own, added = _parse(text, start, symbols[common:], known)
    known.difference_update(added)
    base = symbols[common - 1] if common else 0
    other, _ = _parse(edited, start, [base + e for e in _symbols(edited[base:])], known)
    return edited, *(np.unique(np.concatenate([shared, _hashes(t[start:], [e - start for e in rest])]))[:SIZE]
                     for t, rest in ((text, own), (edited, other)))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity of the phrase sets; two empty texts are alike."""
    union = np.union1d(a, b)[:SIZE]
    return float(np.isin(union, np.intersect1d(a, b, assume_unique=True)).mean()) if len(union) else 1.0


def to_text(fingerprint: np.ndarray) -> str:
    return fingerprint.astype(">u4").tobytes().hex()


def with_successors(docs: DataFrame) -> DataFrame:
    """Texts in blocks of neighbouring ids, each block followed by the next one's first text.

    Columns ``block, guest, doc_id, text``, partitioned by block and sorted; the
    last block is followed by the first.  Rows without an id come last.  Only one
    id per block reaches the driver.
    """
    spark = docs.sparkSession
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("nan")))
    placed = docs.select(F.col("doc_id").cast("bigint"), "text", place.alias("place"))
    n = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = placed.where("doc_id is not null").approxQuantile("place", [i / n for i in range(1, n)], 0.1 / n)
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    blocks = (Bucketizer(splits=splits if len(splits) > 2 else [float("-inf"), 0.0, float("inf")],
                         inputCol="place", outputCol="in_block", handleInvalid="keep")
              .transform(placed).select(F.col("in_block").cast("int").alias("block"), "doc_id", "text"))
    firsts = sorted(tuple(r) for r in blocks.groupBy("block").agg(F.min("doc_id")).collect())
    guests = [(doc_id, firsts[i - 1][0]) for i, (_, doc_id) in enumerate(firsts)]
    if not guests:
        return blocks.select("block", F.lit(False).alias("guest"), "doc_id", "text")
    visits = spark.createDataFrame(guests, "first_id bigint, visited int")
    both = blocks.join(F.broadcast(visits), F.col("doc_id").eqNullSafe(F.col("first_id")), "left").select(
        "doc_id", "text", F.explode(F.expr(
            "filter(array(struct(block, false as guest), struct(visited as block, true as guest)), p -> p.block is not null)"
        )).alias("p"))
    return (both.select("p.block", "p.guest", "doc_id", "text").repartition("block")
            .sortWithinPartitions("block", "guest", F.col("doc_id").asc_nulls_last(), "text"))


def compare_with_successors(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of the text with its end taken from its successor.

    The successor is the text with the next higher ``doc_id``; the first follows
    the last.  Null texts are empty; rows that repeat an id follow each other in
    text order.  Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited`` (likeness to the edited text) and
    ``near_next`` (likeness to the successor).
    """
    schema = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        before = waiting = None  # the last text of the block, and the one whose successor has no fingerprint yet
        for batch in batches:
            for block, guest, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                text = text or ""
                if before and before[0] == block:
                    edited, own, other = fingerprint_with_tail(before[2], text)
                    if waiting:
                        yield *waiting[0], likeness(waiting[1], own)
                    waiting = ((before[1], len(before[2]), hashlib.sha256(edited.encode()).hexdigest(), to_text(own),
                                to_text(other), likeness(own, other)), own)
                    if guest:
                        yield *waiting[0], likeness(own, fingerprint(text))
                        waiting = None
                before = None if guest else (block, doc_id, text)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        names, kinds = zip(*(f.split() for f in schema.split(", ")))
        arrow = {"bigint": pa.int64(), "string": pa.string(), "double": pa.float64()}
        pack = lambda part: pa.RecordBatch.from_arrays(
            [pa.array(c, arrow[k]) for c, k in zip(zip(*part), kinds)], names=list(names))
        for row in rows(batches):
            held.append(row)
            if len(held) == 2000:
                yield pack(held)
                held = []
        if held:
            yield pack(held)

    return with_successors(docs).mapInArrow(compare, schema)

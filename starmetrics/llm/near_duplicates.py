"""Near duplicates: every pair of documents whose word n-gram sets overlap enough.

The search is exact up to hash collisions and follows the PartEnum scheme.  A
Jaccard similarity bounds in how many elements two sets of similar size can
differ.  Cut the hash space into more parts than that, and similar sets agree
on a whole part, whose contents are their common signature.

Equal sets are one node throughout.  Within each group of sets that share a
signature, all are compared with the most typical one; linked ones form components,
and only sets outside its component are then compared with the others.  Bit sketches
that bound the difference from below reject nearly all other candidates without their
sets: a short one first, then one as wide as the set is large.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.llm.batches import joined, list_array, plainly_named, utf8
from starmetrics.llm.components import components
from starmetrics.llm.hashing import byte_values, mix, window_hashes, word_hashes
from starmetrics.llm.storage import stored

# Words are separated by blanks and the ASCII controls from tab to carriage return.
WORDS = byte_values(np.array([b not in (32, 9, 10, 11, 12, 13) for b in range(256)]))
_SKETCH_WORDS = 8
_MOST_SKETCH_WORDS = 1024
_SPLITS = 8
_ROWS = 1000  # described at a time, which bounds a task's memory


def shingle_sets(texts: list[bytes], n: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the runs of n words of each text.

    A text with fewer words has its whole sequence as its only element.
    """
    for _, offsets, buffer in joined(texts):
        starts, _, words = word_hashes(buffer, WORDS)
        windows = window_hashes(words, n)
        first = np.searchsorted(starts, offsets)
        for at, end in zip(first[:-1].tolist(), first[1:].tolist()):
            yield np.unique(windows[at:end - n + 1] if end - at >= n else window_hashes(words[at:end], end - at)
                            ) if end > at else words[:0]


@lru_cache(maxsize=None)
def size_bands(percent: int) -> list[tuple[int, int, int]]:
    """Largest set size of each band, parts to cut the hash space into, and parts to spare.

    Sets that reach the similarity are in the same band or in neighbouring ones.
    As many parts are spared as the smallest of them is likely to leave empty.
    """
    bands, least, below, top = [], 1, 1, 1
    while top < 1 << 40:
        parts, spare = 2 * top * (100 - percent) // (100 + percent) + 1, 0
        for _ in range(40):
            empty = (parts + spare) * exp(-least / (parts + spare))
            spare = max(round(empty + sqrt(empty) - 0.7), 0)
            if spare > 2 * parts:  # so low a similarity leaves most parts empty
                spare = 0
                break
        bands.append((top, parts + spare, spare))
        least, below, top = below + 1, top, max(top + 1, top * 100 // percent)
    return bands


@lru_cache(maxsize=None)
def _tops(percent: int) -> np.ndarray:
    return np.array([b[0] for b in size_bands(percent)])


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which two sets share at least one if they reach the similarity.

    A set takes part in the search of its own size band and of the next.  An
    empty part says little, so it is no signature; a set with more empty parts
    than there are to spare is cut anew with another hash.
    """
    band, out = int(np.searchsorted(_tops(percent), len(elements))), []
    for number in (band, band + 1):
        _, parts, spare = size_bands(percent)[number]
        for split in range(_SPLITS):
            h = elements if not split else np.sort(mix(elements + np.uint64(split)))
            part = ((h >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            edges = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
            salt = np.uint64(number * _SPLITS + split)
            out.append(mix(np.add.reduceat(mix(h), edges) + salt))
            if parts - len(edges) <= spare:
                break
        else:
            out.append(mix(np.array([number], np.uint64)))
    return np.concatenate(out)


def sketch(elements: np.ndarray, words: int = _SKETCH_WORDS) -> np.ndarray:
    """For each of 64 hash classes a word, whether it holds an odd number of elements.

    Two sketches differ in at most as many bits as the sets differ in elements.
    """
    odd = np.bincount((elements & np.uint64(64 * words - 1)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def wide_sketch(elements: np.ndarray) -> np.ndarray:
    """A sketch with two to four classes an element, so that large sets do not fill it either."""
    words = 1 << max(len(elements) // 32, 1).bit_length()
    return sketch(elements, min(max(words, _SKETCH_WORDS), _MOST_SKETCH_WORDS))


def least_difference(x: np.ndarray, y: np.ndarray) -> int:
    """In how many elements two sets differ at least, by their wide sketches.

    Classes of a wider sketch are added up to those of the other.
    """
    words = min(len(x), len(y))
    x, y = (np.bitwise_xor.reduce(s.reshape(-1, words), axis=0) for s in (x, y))
    return int(np.bitwise_count((x ^ y).view(np.uint64)).sum())


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(i, _ROWS) for i in range(0, batch.num_rows, _ROWS))


def set_key(elements: np.ndarray) -> int:
    """A hash of a whole set."""
    return int(mix(mix(elements ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True)).view(np.int64)[0])


def _describe(n: int):
    """Per document: set size, key of the set, and sketches."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            found = [(len(elements), set_key(elements), sketch(elements), wide_sketch(elements))
                     for elements in shingle_sets(utf8(batch.column(1)), n)]
            sizes, keys, sketches, wide = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 list_array(np.concatenate(sketches), np.full(len(keys), _SKETCH_WORDS)),
                 list_array(np.concatenate(wide), np.array([*map(len, wide)]))],
                names=["doc_id", "n_shingles", "key", "sketch", "wide"])
    return describe


def _sign(n: int, percent: int):
    """Key and signatures of each set; copies that follow each other closely are signed once."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            found = {set_key(elements): signatures(elements, percent).view(np.int64)
                     for elements in shingle_sets(utf8(batch.column(0)), n) if len(elements)}
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([*found], pa.int64()), list_array(np.concatenate([*found.values()]), np.array([*map(len, found.values())]))],
                    names=["key", "signatures"])
    return sign


_FURTHER = "signature bigint, first bigint, key bigint, second boolean"


def _with_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows whose signatures and keys lie together: each further key of a signature, beside its first.

    The first further key is marked as the ``second``.
    """
    last_signature = last_key = first_key = None
    begun = False
    for batch in batches:
        signature, key = (c.to_numpy() for c in batch.columns)
        if not len(key):
            continue
        new = np.r_[signature[0] != last_signature, signature[1:] != signature[:-1]]
        fresh = new | np.r_[key[0] != last_key, key[1:] != key[:-1]]
        head = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
        first = np.where(head >= 0, key[head], first_key if first_key is not None else 0)
        last_signature, last_key, first_key = signature[-1], key[-1], first[-1]
        kept = fresh & ~new
        found = np.cumsum(kept)
        found = np.where(head >= 0, found - found[head], found + begun)
        second, begun = kept & (found == 1), bool(found[-1])
        yield pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in (signature, first, key, second)],
                                         names=["signature", "first", "key", "second"])


def _by_most_typical(shared: DataFrame) -> DataFrame:
    """Groups around the set that shares most signatures: each further set of a signature beside its ``first``.

    Copies with edits of their own are nearer to the text they come from than to
    each other, and that text shares more signatures than any of them.
    """
    # A signature's first key stands beside the second one only, so that no row comes twice.
    both = shared.select("signature", F.explode(F.when(F.col("second"), F.array("first", "key")).otherwise(F.array("key"))).alias("key"))
    typical = both.groupBy("key").agg(F.count("*").alias("n"))
    return (both.join(typical, "key").repartition("signature").sortWithinPartitions("signature", F.desc("n"), F.desc("key"))
            .select("signature", "key").mapInArrow(_with_first, _FURTHER).select("first", "key").distinct())


def _may_reach(percent: int) -> F.Column:
    """Whether sizes and sketches of columns x and y allow the similarity."""
    differ = sum((F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i])) for i in range(_SKETCH_WORDS)),
                 F.lit(0))
    n, m = F.col("x.n_shingles"), F.col("y.n_shingles")
    return ((F.least(n, m) * 100 >= F.greatest(n, m) * percent)
            & (differ * (100 + percent) <= (n + m) * (100 - percent)))


def _still_near(percent: int):
    """Of pairs (a, b) with set sizes and wide sketches, those that may reach the similarity."""
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).to_numpy() + batch.column(3).to_numpy()
            differ = np.array([least_difference(x.values.to_numpy(), y.values.to_numpy())
                               for x, y in zip(batch.column(4), batch.column(5))], np.int64)
            yield batch.select([0, 1]).filter(pa.array(differ * (100 + percent) <= sizes * (100 - percent)))
    return near


def _verified(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) of keys whose sets reach the similarity."""
    first, second = (nodes.select(F.col("key").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                                  F.col("wide").alias(f"wide_{name}")) for name in ("a", "b"))
    pairs = stored(stored(pairs.distinct()).join(first, "a").join(second, "b")
                   .select("a", "b", "n_a", "n_b", "wide_a", "wide_b").mapInArrow(_still_near(percent), "a bigint, b bigint"))
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
                    .join(nodes, "key").select("key", "doc_id"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            found = list(shingle_sets(utf8(batch.column(1)), n))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), list_array(np.concatenate(found).view(np.int64), np.array([len(f) for f in found]))],
                    names=["key", "elements"])

    elements = (docs.select("doc_id", "text").join(wanted, "doc_id").select("key", "text")
                .mapInArrow(sets, "key bigint, elements array<bigint>"))
    both = (pairs.join(elements.select(F.col("key").alias("a"), F.col("elements").alias("x")), "a")
            .join(elements.select(F.col("key").alias("b"), F.col("elements").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    return (both.select("a", "b", F.size("x").alias("n"), F.size("y").alias("m"), shared.alias("shared"))
            .where(F.col("shared") * 100 >= (F.col("n") + F.col("m") - F.col("shared")) * percent).select("a", "b"))


def near_duplicate_groups(docs: DataFrame, n: int = 5, similarity: float = 0.8) -> DataFrame:
    """Groups of documents that are linked by the similarity of their word n-gram sets.

    ``docs`` has ``doc_id`` (bigint) and ``text``; A-Z count as a-z.  Two
    documents link when their sets' Jaccard similarity reaches ``similarity``, in
    whole percents.  Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the least id that can be reached by links.  Texts without
    words, and null texts, are linked with nothing.  Repeated rows link like any
    other copies; rows without an id can link others but never name a group.
    """
    percent = round(similarity * 100)
    described = stored(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _describe(n), "doc_id bigint, n_shingles bigint, key bigint, sketch array<bigint>, wide array<bigint>"))
    filled = described.where("n_shingles > 0")
    nodes = stored(filled.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                                             F.first("sketch").alias("sketch"), F.first("wide").alias("wide")))
    # Signatures take far more room than all else, so they go straight into the shuffle instead of a table.
    signed = docs.select("text").mapInArrow(_sign(n, percent), "key bigint, signatures array<bigint>")
    shared = stored(signed.select(F.explode("signatures").alias("signature"), "key").repartition("signature")
                    .sortWithinPartitions("signature", "key")
                    .mapInArrow(_with_first, _FURTHER))

    described_nodes = nodes.select("key", F.struct("n_shingles", "sketch").alias("about"))
    groups = stored(_by_most_typical(shared))
    pairs = (groups.join(described_nodes.withColumnsRenamed({"key": "first", "about": "x"}), "first")
             .join(described_nodes.withColumnRenamed("about", "y"), "key")
             .where(_may_reach(percent)).select(F.col("first").alias("a"), F.col("key").alias("b")))
    links = stored(_verified(docs, nodes, pairs, n, percent))
    roots = components(links)

    # Members of each group with their components; those outside the first one's component against all others.
    about = stored(described_nodes.join(roots.withColumnRenamed("node", "key"), "key", "left")
                   .select("key", "about", F.coalesce("root", "key").alias("root")))
    members = groups.join(about, "key").join(
        about.select(F.col("key").alias("first"), F.col("root").alias("first_root")), "first")
    outside = members.where("root <> first_root").select(
        "first", F.col("key").alias("a"), F.col("root").alias("a_root"), F.col("about").alias("x"))
    inside = members.select("first", F.col("key").alias("b"), F.col("root").alias("b_root"),
                            (F.col("root") != F.col("first_root")).alias("b_outside"), F.col("about").alias("y"))
    rest = (outside.join(inside, "first")
            .where((F.col("a_root") != F.col("b_root")) & (~F.col("b_outside") | (F.col("a") < F.col("b"))) & _may_reach(percent))
            .select("a", "b"))
    more = _verified(docs, nodes, rest, n, percent)
    roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))

    grouped = nodes.join(roots.withColumnRenamed("node", "key"), "key", "left").select(
        "key", "doc_id", F.coalesce("root", "key").alias("root"))
    named = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labels = grouped.join(named, "root").select("key", "component_id")
    return described.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("key")).alias("key")).join(
        labels, "key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
        .alias("component_id"))


def drop_near_duplicates(docs: DataFrame, n: int = 5, similarity: float = 0.8) -> DataFrame:
    """The documents, in their own columns, with exactly one left of each group.

    The least id stays, rows without an id come last, and a hash of the row
    decides among equal ids.  Texts without words are in no group and all stay.
    """
    names, docs = docs.columns, plainly_named(docs)
    row = F.xxhash64(*[F.to_json(c) if "map<" in kind else F.col(c) for c, kind in docs.dtypes]).alias("_row")
    groups = near_duplicate_groups(docs.select(row.alias("doc_id"), "text"), n, similarity).where("n_shingles > 0")
    members = stored(groups.groupBy(F.col("doc_id").alias("_row"))
                     .agg(F.first("component_id").alias("group"), F.count("*").alias("times"))
                     .join(docs.select(row, "doc_id").distinct(), "_row"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    first = stored(members.groupBy("group").agg(F.min(order).alias("least")).select("least._row"))
    gone = stored(members.join(first, "_row", "left_anti").select("_row"))
    repeated = stored(members.where("times > 1").join(first, "_row", "left_semi").select("_row"))
    rows = docs.select("*", row)
    kept = rows.join(gone, "_row", "left_anti")
    if not repeated.isEmpty():
        once = rows.dropDuplicates(["_row"]).join(repeated, "_row", "left_semi")
        kept = kept.join(repeated, "_row", "left_anti").unionByName(once)
    return kept.select(*docs.columns).toDF(*names)

"""Spelling variants: words one edit apart, and the common form each of them stands for.

Words that differ by one letter have nearly the same letters.  Seen as a binary
vector over its letters, a word changes in one place when a letter is inserted or
deleted and in two when one is replaced.  The alphabet is dealt into parts; such
words then agree on all parts but one, or all but two.  An edit also leaves the first or the
last half of the shorter word as it was.  Each choice of the parts to leave out and
the half to keep gives a signature; equal ones are joined and the edit is verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.llm.batches import list_array
from starmetrics.llm.hashing import mix
from starmetrics.llm.storage import stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
_PARTS = 4
_LEFT_OUT = [(p,) for p in range(_PARTS)] + list(combinations(range(_PARTS), 2))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and their occurrences in each batch of texts."""
    for batch in batches:
        runs, words = Counter(), Counter()
        for text in batch.column(0):
            runs.update(LETTERS.findall(text.as_py() or ""))
        for run, n in runs.items():
            words[run.encode().lower().decode()] += n  # bytes know no letters but A-Z
        yield pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())],
                                         names=["word", "n"])


def count_words(docs: DataFrame, shortest: int, rarest: int) -> DataFrame:
    """``word`` and its occurrences ``n`` over the whole texts; A-Z count as a-z, other letters stay."""
    counts = docs.select("text").mapInArrow(_count, "word string, n bigint").where(F.char_length("word") >= shortest)
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= rarest)


def _sums(values: np.ndarray) -> np.ndarray:
    """Sums of all before each position; differences of them are sums of runs."""
    return np.r_[np.uint64(0), np.cumsum(values, dtype=np.uint64)]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add hashes of which words one edit apart share at least one.

    The letters of a part are hashed by the sum of a random number for each, so that
    leaving out a part is a subtraction.
    """
    for batch in batches:
        lengths = pc.utf8_length(batch.column(0)).to_numpy(zero_copy_only=False).astype(np.int64)
        letters = np.frombuffer("".join(batch.column(0).to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
        edges = np.r_[0, np.cumsum(lengths)]
        start, end, at = edges[:-1], edges[1:], np.arange(len(letters))
        in_part = [_sums(np.where(letters % np.uint64(_PARTS) == part, mix(letters), np.uint64(0))) for part in range(_PARTS)]
        parts = [sums[end] - sums[start] for sums in in_part]
        from_start, to_end = (_sums(mix(letters + (np.abs(at - np.repeat(edge, lengths)).astype(np.uint64) << np.uint64(32))))
                              for edge in (start, end))
        signed = []
        for number, left_out in enumerate(_LEFT_OUT):
            kept = sum(parts) - sum(parts[p] for p in left_out)
            for longer in (lengths, lengths + 1) if len(left_out) == 1 else (lengths,):
                half = (longer - (len(left_out) == 1)) // 2
                case = mix((longer * len(_LEFT_OUT) + number).astype(np.uint64))
                signed += [mix(mix(kept + case) + from_start[start + half] - from_start[start]),
                           mix(mix(kept - case) + to_end[end] - to_end[end - half])]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, list_array(np.stack(signed, 1).ravel().view(np.int64), np.full(len(lengths), len(signed)))],
            names=["word", "n", "signatures"])


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of words one inserted, deleted or replaced code point apart.

    Returns ``word``, ``n``, ``near`` and ``near_n``, each pair in both directions.
    """
    signed = stored(words.select("word", "n").mapInArrow(_sign, "word string, n bigint, signatures array<bigint>"))
    signed = signed.select(F.explode("signatures").alias("signature"), "word", "n")
    pairs = signed.alias("a").join(signed.alias("b"), "signature").where(
        "a.word < b.word and levenshtein(a.word, b.word, 1) = 1").select(
        F.struct("a.word", "a.n").alias("a"), F.struct("b.word", "b.n").alias("b")).distinct()
    return pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")
                        ).select("p.a.word", "p.a.n", F.col("p.b.word").alias("near"), F.col("p.b.n").alias("near_n"))


def spelling_forms(docs: DataFrame, shortest: int = 5, rarest: int = 3, times: int = 2) -> DataFrame:
    """The form that each word of the texts stands for.

    ``docs`` has a column ``text``; null texts have no words.  Words are runs of
    Latin letters with at least ``shortest`` code points and ``rarest``
    occurrences.  A word's ``form`` is its most frequent near word (of equally
    frequent ones the first in code-point order) if that occurs at least ``times``
    as often, else null.  ``root`` follows the forms to the last one.  Returns
    ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.
    """
    words = stored(count_words(docs, shortest, rarest))
    best = near_words(words).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    form = F.when(-F.col("best.rank") >= F.col("n") * times, F.col("best"))
    near = stored(best.select("word", "n_near", form["near"].alias("form"), (-form["rank"]).alias("form_n")))
    found = words.join(near, "word", "left").join(_roots(near.where("form is not null")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """The last form of every word that has one; each round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumped = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                   F.col("next").isNotNull().alias("moved")))
        roots = jumped.drop("moved")
        if jumped.where("moved").isEmpty():
            return roots

"""Mix sources to target weights: whole documents, some of them repeated, chosen by hash.

Every source gets a share of the words by its weight, up to a number of repeats.
What a target leaves after whole repeats of its source is taken from documents
whose hash is below a threshold.  Thresholds come from histograms of words by
source, grade (the bit length of a document's size) and hash range; only the range
that a budget ends in is counted again in finer ranges.  What does not fit in one
grade goes to the next smaller one, so that a very long document at the threshold
does not push its source off target, and documents are never sorted or cut.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.llm.storage import stored
from starmetrics.operators.surrogate_keys import with_surrogate_key

_PLACE_BITS = 60
_STEP_BITS = 10  # hash ranges are divided by 1,024 at a time
_FITTED = "source string, grade int, range bigint, threshold bigint, divisible boolean, budget double"


def _measures() -> dict[str, F.Column]:
    """Size in words, place in the hash order, and grade of a document."""
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    return {"size": size, "place": F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - _PLACE_BITS),
            "grade": F.length(F.bin(size))}


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: int) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of every source of ``sizes`` (source, size).

    Sources in code-point order, null last, take the weights in turn.  They share
    ``share`` times all words by weight; a target stops at ``most`` times its
    source's size, and the others share the rest by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.col("source").isNull().alias("unnamed"))
    ranked = with_surrogate_key(totals, "rank", ["unnamed", "source"], start=0)
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights)).cast("int") + 1)
    sources = stored(ranked.select("source", "source_size", turn.cast("bigint").alias("weight")))
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0  # words for each unit of weight; rises as sources reach their limit
    while True:
        below = F.col("weight") * F.lit(level) < F.col("source_size") * most
        sharing, full = sources.agg(F.sum(F.when(below, F.col("weight"))), F.sum(F.when(~below, F.col("source_size")))).first()
        raised = (share * words - most * (full or 0)) / sharing if sharing else level
        if raised <= level:
            break
        level = raised
    target = F.least(F.col("weight") * F.lit(level), (F.col("source_size") * most).cast("double"))
    return sources.select("source", "source_size", target.alias("target"))


def _fit(shift: int):
    """Take hash ranges of one source, large grades first, while they fit the budget."""
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows, budget, found = rows.sort_values(["grade", "range"], ascending=[False, True]), rows["budget"].iloc[0], []
        for grade, part in rows.groupby("grade", sort=False):
            budget += part["part"].iloc[0] * part["words"].sum()
            taken = np.cumsum(part["words"].to_numpy())
            fits = int(np.searchsorted(taken, budget, "right"))
            budget -= taken[fits - 1] if fits else 0
            ranges = part["range"].to_numpy()
            end = fits == len(part)
            at = int(ranges[-1]) + 1 if end else int(ranges[fits])
            found.append((grade, at, at << shift, not end and bool(part["divisible"].iloc[fits])))
        out = pd.DataFrame(found, columns=["grade", "range", "threshold", "divisible"])
        return out.assign(source=rows["source"].iloc[0], budget=budget)[
            ["source", "grade", "range", "threshold", "divisible", "budget"]]
    return fit


def _thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """For every source and grade, the hash place below which documents are taken once more."""
    same_source = F.col("d.source").eqNullSafe(F.col("t.source"))
    part = F.coalesce((F.col("target") / F.nullif("source_size", F.lit(0))) % 1, F.lit(0.0))
    counted = sizes.alias("d").join(targets.alias("t"), same_source).select("d.*", part.alias("part"), F.lit(0.0).alias("budget"))
    levels = []
    for shift in range(_PLACE_BITS - _STEP_BITS, -1, -_STEP_BITS):
        histogram = counted.groupBy("source", "grade", "part", "budget", F.shiftright("place", shift).alias("range")).agg(
            F.sum("size").alias("words"), (F.min("place") < F.max("place")).alias("divisible"))
        levels.append(stored(histogram.groupBy("source").applyInPandas(_fit(shift), _FITTED)))
        unfinished = levels[-1].where("divisible and budget >= 1")
        if unfinished.isEmpty():
            break
        counted = sizes.alias("d").join(unfinished.alias("t"), same_source & (F.col("d.grade") == F.col("t.grade")) & (
            F.shiftright("d.place", shift) == F.col("t.range"))).select("d.*", F.lit(0.0).alias("part"), "t.budget")
    return reduce(DataFrame.union, levels).groupBy("source", "grade").agg(F.max("threshold").alias("threshold"))


def _planned(sizes: DataFrame, rows: DataFrame, weights: Sequence[int], share: float, most: int) -> DataFrame:
    """``rows`` (with source, size, place and grade) and their source's numbers and repeats."""
    targets = stored(source_targets(sizes, weights, share, most))
    plan = stored(_thresholds(sizes, targets).alias("d").join(
        targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))).select("t.*", "grade", "threshold"))
    whole = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    return rows.alias("d").join(plan.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")) & (
        F.col("d.grade") == F.col("t.grade"))).select(
        "d.*", "source_size", "target", (whole + (F.col("place") < F.col("threshold")).cast("int")).alias("repeats"))


def source_mix(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """How often a mix takes each document: one row per row of ``docs`` (doc_id, source, text).

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` and
    ``repeats`` (0 to ``most``).  The same rows always give the same mix.  A source
    misses its target by less than its smallest documents at a threshold.  Null
    texts have no words; documents without words follow their hash like any other.
    Repeated rows have one hash, so all of them are taken or none.
    """
    sizes = stored(docs.select("doc_id", "source", *[c.alias(n) for n, c in _measures().items()]))
    return _planned(sizes, sizes, weights, share, most).drop("place", "grade")


def mixed_documents(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """The documents of the mix, in their own columns, each as often as ``source_mix`` takes it."""
    measures = [c.alias(n) for n, c in _measures().items()]
    sizes = stored(docs.select("source", *measures))
    rows = docs.select(F.struct("*").alias("row"), "source", *measures)
    return _planned(sizes, rows, weights, share, most).select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("repeats").cast("int")))).select("row.*")

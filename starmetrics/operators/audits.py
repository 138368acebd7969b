"""Key audits: primary keys, repeated business keys and orphaned foreign keys.

Parquet tables cannot enforce key constraints, so the warehouse declares them
and these operators check them.  Every audit aggregates before it joins, so a
hot key costs one pre-aggregated row, not a skewed partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def primary_key_summary(table_name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: ``table_name, null_keys, repeated_values, surplus_rows``."""
    nulls = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    counts = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum(F.when(nulls, F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count(F.when(~nulls & (F.col("_n") > 1), F.lit(1))).cast("bigint")
        .alias("repeated_values"),
        F.coalesce(F.sum(F.when(~nulls & (F.col("_n") > 1), F.col("_n") - 1)), F.lit(0))
        .cast("bigint").alias("surplus_rows"),
    )


def business_key_repeats(table_name: str, df: DataFrame, key: str) -> DataFrame:
    """Business key values held by two or more rows: ``table_name, business_key, row_count``."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.col(key).cast("bigint").alias("business_key"),
            F.col("row_count").cast("bigint"),
        )
    )


def foreign_key_violations(child: DataFrame,
                           constraints: Mapping[str, tuple[str, DataFrame, str]]) -> DataFrame:
    """``constraint_name, orphan_rows`` for each ``{name: (column, parent, parent_key)}``.

    Surrogate ids are numbered without gaps, which one aggregate over each parent
    confirms.  An id then has a parent exactly if it lies between the least and the
    largest, so a single scan of the child finds the orphans and shuffles no keys.
    Only constraints whose parent ids do have gaps are looked up by an anti-join.
    Keys are compared as ``bigint``; null keys are no orphans.
    """
    spark = child.sparkSession
    parents = {(id(parent), key): parent.select(F.col(key).cast("bigint").alias("id")) for _, parent, key in constraints.values()}
    spans = reduce(DataFrame.union, [
        keys.agg(F.lit(i).alias("i"), F.min("id"), F.max("id"), F.count_distinct("id")) for i, keys in enumerate(parents.values())])
    found = {i: (first, last, n) for i, first, last, n in spans.collect()}
    span_of = {place: found[i] for i, place in enumerate(parents)}
    orphans, gaps = {}, {}
    for name, (column, parent, key) in constraints.items():
        first, last, n = span_of[id(parent), key]
        if n == 0:
            orphans[name] = F.col(column).isNotNull()
        elif last - first + 1 == n:
            orphans[name] = ~F.col(column).cast("bigint").between(first, last)
        else:
            gaps[name] = (column, parents[id(parent), key])
    counts = [_looked_up(child, gaps)] if gaps else []
    if orphans:
        counts.append(child.agg(*[F.count_if(orphan).alias(name) for name, orphan in orphans.items()]).select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("constraint_name"), F.col(f"`{name}`").alias("orphan_rows")) for name in orphans
        ])).alias("o")).select("o.*"))
    names = spark.createDataFrame([(n, i) for i, n in enumerate(constraints)], "constraint_name string, _pos int")
    return (names.join(reduce(DataFrame.union, counts), "constraint_name", "left")
            .select("constraint_name", F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"), "_pos")
            .orderBy("_pos").drop("_pos"))


def _looked_up(child: DataFrame, constraints: Mapping[str, tuple[str, DataFrame]]) -> DataFrame:
    """Orphans of each ``{name: (column, parent ids)}``: keys are counted first, so that hot ones collapse."""
    pairs = child.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("constraint_name"), F.col(column).cast("bigint").alias("id"))
        for name, (column, _) in constraints.items()
    ])).alias("_p")).select("_p.*").where("id IS NOT NULL")
    counted = pairs.groupBy("constraint_name", "id").agg(F.count("*").alias("n"))
    parents = reduce(DataFrame.union, [keys.select(F.lit(name).alias("constraint_name"), "id")
                                       for name, (_, keys) in constraints.items()])
    return (counted.join(parents, ["constraint_name", "id"], "left_anti")
            .groupBy("constraint_name").agg(F.sum("n").alias("orphan_rows")))

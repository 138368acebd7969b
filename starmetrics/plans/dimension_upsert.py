"""Refresh a stored dimension from a new delivery without rebuilding it.

A key that is delivered again keeps its surrogate id and takes the delivered
values; a new key gets an id after the largest stored one.  Keys that the
delivery does not mention stay as they are.  Where a key has several rows, stored
and delivered ones are paired in order; stored rows beyond the delivered ones are
superseded and leave, so that a later fact load matches each line once per
delivered row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmetrics.operators.surrogate_keys import with_surrogate_key
from starmetrics.sources.catalog import TableStore


def upsert_dimension(existing: DataFrame, delivered: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """The refreshed rows with their ids and a ``change``: kept, updated or added."""
    attrs = [c for c in existing.columns if c != id_col]
    nth = lambda *order: F.row_number().over(Window.partitionBy(key_col).orderBy(*order))
    incoming = delivered.select(*attrs).distinct().withColumn("_nth", nth(*attrs))
    again = incoming.select(F.col(key_col).alias("_again")).distinct()
    stored = (existing.withColumn("_nth", nth(id_col))
              .join(again, F.col(key_col).eqNullSafe(F.col("_again")), "left_semi"))
    untouched = existing.join(again, F.col(key_col).eqNullSafe(F.col("_again")), "left_anti")
    same_row = (F.col(f"new.{key_col}").eqNullSafe(F.col(f"old.{key_col}"))
                & (F.col("new._nth") == F.col("old._nth")))
    paired = incoming.alias("new").join(stored.alias("old"), same_row, "left")
    equal = F.lit(True)
    for c in attrs:
        equal = equal & F.col(f"new.`{c}`").eqNullSafe(F.col(f"old.`{c}`"))
    matched = paired.select(F.col(f"old.{id_col}").alias(id_col), *[F.col(f"new.`{c}`") for c in attrs],
                            F.when(equal, "kept").otherwise("updated").alias("change"))
    next_id = existing.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0] + 1
    added = with_surrogate_key(matched.where(F.col(id_col).isNull()).select(*attrs), id_col, start=next_id)
    return (untouched.withColumn("change", F.lit("kept"))
            .unionByName(matched.where(F.col(id_col).isNotNull()))
            .unionByName(added.withColumn("change", F.lit("added"))))


def upsert_dimension_report(store: TableStore, name: str, delivered: DataFrame) -> DataFrame:
    """Refresh stored table ``name``; returns its new rows with ``change``.

    The dimension's first column is its surrogate id, the second its business key.
    """
    existing = store.table(name)
    refreshed = upsert_dimension(existing, delivered, *existing.columns[:2])
    changes = store.replace(f"{name}_changes", refreshed)
    store.replace(name, changes.select(*existing.columns))
    return changes

"""Key lookups of a star-schema load: geography, surrogate keys, date roles.

Small reference tables (nation, region, the calendar) are broadcast only after
their row count is checked against a bound; larger ones are left to Spark,
which chooses a shuffle join and, with adaptive execution, splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.operators.skew import salted_join

# Largest table broadcast by a checked lookup: well above any calendar or
# geography table, far below anything that grows with the order data.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast if ``df`` has at most ``max_rows`` rows, else leave it.

    Counting runs a job over the rows.
    """
    return F.broadcast(df) if _is_small(df, max_rows) else df


def with_geography(df: DataFrame, nation_key: str, nation: DataFrame, region: DataFrame,
                   nation_name: str = "nation", region_name: str = "region") -> DataFrame:
    """Attach nation and region names; rows without both are dropped (inner joins).

    The nation-region table is broadcast after a size check.
    """
    geo = nation.join(region, F.col("n_regionkey") == F.col("r_regionkey"), "inner").select(
        F.col("n_nationkey").alias("_geo_nationkey"),
        F.col("n_name").alias(nation_name),
        F.col("r_name").alias(region_name),
    )
    joined = df.join(bounded_broadcast(geo), F.col(nation_key) == F.col("_geo_nationkey"), "inner")
    return joined.drop("_geo_nationkey")


def _is_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    # Not limit(): it would bring the rows of all partitions to one task.
    return df.count() <= max_rows


def lookup_key(df: DataFrame, dim: DataFrame, left_on: str, right_on: str,
               take: Sequence[str], how: str = "inner", hot: Sequence = (),
               salt_from: Sequence[str] | None = None) -> DataFrame:
    """Join ``dim`` on ``left_on = right_on`` and add its ``take`` columns.

    An inner lookup drops rows without a match; a key with two dimension rows
    yields two rows.  Keys listed in ``hot`` are salted (see ``skew``).
    """
    right = dim.select(F.col(right_on).alias("_lk_key"), *take)
    return salted_join(df, right, left_on, "_lk_key", hot, how, salt_from=salt_from).drop(
        "_lk_key")


def lookup_dates(df: DataFrame, dim_date: DataFrame, roles: Mapping[str, str],
                 key: str = "date_key", id_col: str = "date_id",
                 max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Resolve each ``{id column: date column}`` role against one calendar.

    The calendar is broadcast when its size is within ``max_rows``; a null or
    uncovered date drops the row.
    """
    calendar = dim_date.select(key, id_col)
    if _is_small(calendar, max_rows):
        calendar = F.broadcast(calendar)
    out = df
    for out_col, date_col in roles.items():
        role = calendar.select(F.col(key).alias(f"_{out_col}_key"), F.col(id_col).alias(out_col))
        out = out.join(role, F.col(date_col) == F.col(f"_{out_col}_key"), "inner").drop(
            f"_{out_col}_key"
        )
    return out

"""Hot-key detection and salted joins for skewed lookups.

A hot key (one part on a tenth of all lines, one customer on a few percent of
orders, or worse) sends all its rows to one task of a shuffle join.  Salting
spreads them: rows of the hot keys on the large side get a salt from a hash of
their own columns, the dimension rows of those keys are repeated once per
salt, and the join matches on (key, salt).  Only the hot keys' dimension rows
are repeated, so the extra rows are bounded by ``len(hot) * buckets`` times the
rows per key.  Cold keys keep salt 0 and join as before.  The result is the
same as the plain join.

Hot keys are found from a sample of the key column; at most ``1 / min_share``
keys can qualify, so the list brought to the driver is bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MIN_SHARE = 0.01
DEFAULT_SAMPLE_FRACTION = 0.01
DEFAULT_MIN_SAMPLED = 50
DEFAULT_BUCKETS = 32


def hot_keys(df: DataFrame, column: str, min_share: float = DEFAULT_MIN_SHARE,
             sample_fraction: float = DEFAULT_SAMPLE_FRACTION,
             min_sampled: int = DEFAULT_MIN_SAMPLED, seed: int = 17) -> list:
    """Non-null keys holding at least ``min_share`` of a sample of ``df``'s rows.

    A key needs ``min_sampled`` sampled rows as well, so small inputs report
    none.  One job: a rollup gives the per-key counts and the sampled total
    together, and only the ``1 / min_share`` largest reach the driver.
    """
    limit = int(1 / min_share)
    sample = df.select(column).sample(fraction=sample_fraction, seed=seed)
    counted = sample.rollup(column).agg(F.count(F.lit(1)).alias("_n"),
                                        F.grouping(column).alias("_total"))
    rows = counted.orderBy(F.col("_n").desc()).limit(limit + 1).collect()
    totals = [r["_n"] for r in rows if r["_total"] == 1]
    if not totals or totals[0] == 0:
        return []
    threshold = max(min_share * totals[0], min_sampled)
    return [r[column] for r in rows
            if r["_total"] == 0 and r[column] is not None and r["_n"] >= threshold]


def line_salt() -> Column:
    """A column to take salts from, different between repeated rows; small, as it travels with every row."""
    return F.floor(F.rand(17) * 4096).cast("int").alias("_line_salt")


def salted_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                hot: Sequence, how: str = "inner", buckets: int = DEFAULT_BUCKETS,
                salt_from: Sequence[str] | None = None) -> DataFrame:
    """``left`` joined to ``right`` on ``left_key = right_key``, hot keys salted.

    ``salt_from`` names the left columns hashed into a salt (default: all of
    them).  Returns the join's columns without the salt.
    """
    if not hot:
        return left.join(right, F.col(left_key) == F.col(right_key), how)
    hot_values = list(hot)
    source = list(salt_from) if salt_from else list(left.columns)
    salt = F.when(F.col(left_key).isin(hot_values),
                  F.pmod(F.xxhash64(*[F.col(c) for c in source]), F.lit(buckets))
                  ).otherwise(F.lit(0)).cast("int")
    salted_left = left.withColumn("_salt_l", salt)
    replicas = F.when(F.col(right_key).isin(hot_values),
                      F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_right = right.withColumn("_salt_r", F.explode(replicas))
    joined = salted_left.join(
        salted_right,
        (F.col(left_key) == F.col(right_key)) & (F.col("_salt_l") == F.col("_salt_r")),
        how,
    )
    return joined.drop("_salt_l", "_salt_r")

"""Reproducible dense surrogate keys without a single-partition window.

The id of a row is its 1-based rank in the order of ``order_by`` (the business
key first, the remaining columns breaking ties), plus an optional offset.  It
depends only on the rows, never on how they are partitioned, so rebuilding
from the same input gives the same ids.

Plan: one range shuffle on the ordering columns (Spark samples the boundaries),
a sort inside each partition, a row number inside each partition taken from
``monotonically_increasing_id``, and a per-partition offset from the running
total of partition sizes.  The offsets table has one row per partition, so
broadcasting it is bounded by the partition count, not by the data.

The numbered rows are checkpointed to the shared checkpoint folder before
their sizes are counted, so the sizes and the row numbers come from the same
materialized partitions even if executors are lost and stages rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmetrics.session import shared_dir

_PARTITION_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def with_surrogate_key(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[str] | None = None,
    start: int = 1,
    distinct: bool = False,
    num_partitions: int | None = None,
    checkpoint: bool = True,
) -> DataFrame:
    """Prepend ``id_col``: ``start`` plus the 0-based rank of each row.

    ``order_by`` defaults to all columns in order; it must identify rows
    uniquely (use ``distinct=True`` to collapse exact repeats first),
    otherwise tied rows get arbitrary but distinct ids.
    """
    columns = list(df.columns)
    order = list(order_by) if order_by else columns
    if distinct:
        # Collapse copies before the range shuffle: the partial aggregation
        # runs map-side, so even a group of copies holding a large share of
        # the rows reaches the range shuffle as one row per input partition.
        df = df.distinct()
    keys = [F.col(c).asc_nulls_first() for c in order]
    if num_partitions is None and not checkpoint:
        # Unmaterialized rows are read twice (sizes and numbering); a fixed
        # count keeps both reads on the same partitions.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Without a fixed count, adaptive execution may merge adjacent ranges; a
    # merged partition is still one contiguous range, and the checkpoint fixes
    # the partitions both reads see, so the numbering holds.
    ranged = (df.repartitionByRange(*keys) if num_partitions is None
              else df.repartitionByRange(num_partitions, *keys))
    numbered = (
        ranged.sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order])
        .withColumn("_sk_mono", F.monotonically_increasing_id())
        .withColumn("_sk_part", F.shiftright("_sk_mono", _PARTITION_BITS))
        .withColumn(
            "_sk_row", F.col("_sk_mono") - F.shiftleft(F.col("_sk_part"), _PARTITION_BITS)
        )
    )
    if checkpoint:
        shared_dir(df.sparkSession)
        numbered = numbered.checkpoint(eager=True)
    sizes = numbered.groupBy("_sk_part").agg(F.count(F.lit(1)).alias("_sk_n"))
    before = Window.orderBy("_sk_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_sk_part", F.coalesce(F.sum("_sk_n").over(before), F.lit(0)).alias("_sk_offset")
    )
    keyed = numbered.join(F.broadcast(offsets), "_sk_part")
    return keyed.select(
        (F.col("_sk_offset") + F.col("_sk_row") + F.lit(start)).cast("bigint").alias(id_col),
        *columns,
    )

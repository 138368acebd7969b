"""Continuous loads of arriving order-line records.

``src_lineitem`` records arrive as Parquet files in a landing folder, read in
arrival (file) order by the file stream source.  Two jobs use them:

* **Fact stream load** - each micro-batch goes through the same seven lookups
  as the batch fact load, against the stored dimensions restricted to the
  batch's keys, and is appended to the warehouse's ``fact_order_line``, where
  metric queries find it; records that fail a lookup go to the quarantine.  The
  warehouse logs each batch by checkpoint and number, and a batch that is
  replayed adds nothing, so together with the checkpointed offsets a stop and
  restart neither loses nor repeats rows.  Late records load like any other;
  corrections are appended.

* **Daily revenue** - a stateful streaming aggregation keeps, per ship date
  and order, the line count and net amount.  Each batch emits the changed
  (date, order) totals and publishes the totals of the days they belong to, from
  the latest of every pair, so distinct orders per day are exact, late records
  revise earlier days, and ``read_daily_revenue`` shows the days at any time.  No watermark is set, so no late record is dropped;
  the state grows with the number of (date, order) pairs and is spread over
  the state store partitions.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.plans import load_quality
from starmetrics.operators.lookups import bounded_broadcast
from starmetrics.operators.skew import hot_keys
from starmetrics.plans.warehouse import LoadSkew, Warehouse, build_fact_order_line, fact_rows
from starmetrics.sources.schemas import SOURCE_SCHEMAS
from starmetrics.sources.tables import conform

BATCH_COLUMN = "batch_id"


def _is_single_file(spark: SparkSession, path: str) -> bool:
    """True if ``path`` names one existing file (not a folder or a glob)."""
    if any(ch in path for ch in "*?[{"):
        return False
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def lineitem_stream(spark: SparkSession, path: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed stream of order-line records from a landing folder, a glob or one file.

    The file source reads folders; a single file is read through its folder
    with a file-name filter.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS["lineitem"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_single_file(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        stream = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        stream = reader.parquet(path)
    return conform(stream, SOURCE_SCHEMAS["lineitem"])


def _dims(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {name: warehouse.table(name) for name in
            ("dim_order_header", "dim_part", "dim_supplier", "dim_customer", "dim_date")}


def restrict_to_batch(batch: DataFrame, dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The dimension rows a micro-batch can match, found by semi-joins on its keys.

    The batch's distinct keys are broadcast after a size check, so the large
    dimensions are filtered where they are read instead of being shuffled
    for every micro-batch; the lookups then join the batch with these few
    rows.  Matches are the same as against the whole dimensions.
    """
    def keys(df: DataFrame, column: str, name: str) -> DataFrame:
        return bounded_broadcast(df.select(F.col(column).alias(name)).distinct())

    orders = dims["dim_order_header"].join(keys(batch, "l_orderkey", "order_key"), "order_key",
                                           "left_semi")
    return {
        "dim_order_header": orders,
        "dim_customer": dims["dim_customer"].join(
            keys(orders, "customer_key", "customer_key"), "customer_key", "left_semi"),
        "dim_part": dims["dim_part"].join(keys(batch, "l_partkey", "part_key"), "part_key",
                                          "left_semi"),
        "dim_supplier": dims["dim_supplier"].join(
            keys(batch, "l_suppkey", "supplier_key"), "supplier_key", "left_semi"),
        "dim_date": dims["dim_date"],
    }


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def fact_batch_writer(warehouse: Warehouse, stream: str, quarantine_path: str):
    """The ``foreachBatch`` function of the fact stream load; ``stream`` names it in the warehouse's log.

    Hot ordering customers are taken from the warehouse build (or sampled
    once from the order header); hot parts, suppliers and orders are sampled
    from each micro-batch, which is persisted while it is processed.
    """
    dims = _dims(warehouse)
    customers = (warehouse.skew.customers if warehouse.skew is not None
                 else tuple(hot_keys(dims["dim_order_header"], "customer_key")))

    def load(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            dims_now = restrict_to_batch(batch, dims)
            skew = LoadSkew(parts=tuple(hot_keys(batch, "l_partkey")),
                            suppliers=tuple(hot_keys(batch, "l_suppkey")),
                            orders=tuple(hot_keys(batch, "l_orderkey")),
                            customers=customers)
            fact = build_fact_order_line(batch, dims_now["dim_order_header"],
                                         dims_now["dim_part"], dims_now["dim_supplier"],
                                         dims_now["dim_customer"], dims_now["dim_date"], skew=skew)
            outcomes = load_quality.line_outcomes(batch, dims_now["dim_order_header"],
                                                 dims_now["dim_part"], dims_now["dim_supplier"],
                                                 dims_now["dim_customer"], dims_now["dim_date"],
                                                 skew=skew)
            load_quality.quarantine(outcomes).write.mode("overwrite").parquet(
                _batch_path(quarantine_path, batch_id))
            warehouse.append_facts(fact, f"{stream}#{batch_id}")
        finally:
            batch.unpersist()

    return load


def start_fact_stream_load(spark: SparkSession, warehouse: Warehouse, landing: str,
                           quarantine_path: str, checkpoint: str, available_now: bool = True,
                           max_files_per_trigger: int | None = None, processing_time: str | None = None):
    """Start loading arriving records into the warehouse's fact; returns the ``StreamingQuery``."""
    writer = (
        lineitem_stream(spark, landing, max_files_per_trigger).writeStream
        .foreachBatch(fact_batch_writer(warehouse, checkpoint, quarantine_path))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows written by a batch writer; empty if there are none yet."""
    try:
        frame = spark.read.schema(schema).parquet(path)
    except Exception as exc:  # no batch written yet
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    return frame


def run_fact_stream_load(spark: SparkSession, warehouse: Warehouse, landing: str, quarantine_path: str,
                         checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume everything available, then return the warehouse's fact."""
    start_fact_stream_load(spark, warehouse, landing, quarantine_path, checkpoint,
                           max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return warehouse.table("fact_order_line")


# -- daily revenue -----------------------------------------------------------------
UPDATES = f"ship_date date, order_header_id bigint, line_items bigint, net_amount decimal(28,2), {BATCH_COLUMN} bigint"
DAYS = ("ship_date date, total_line_items bigint, total_net_amount decimal(28,2), total_orders bigint, "
        f"{BATCH_COLUMN} bigint")


def daily_pairs(stream: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Streaming (ship date, order) totals of the fact rows of arriving records.

    No late record is dropped; the state keeps every pair.
    """
    dims = _dims(warehouse)
    facts = fact_rows(stream, dims["dim_order_header"], dims["dim_part"], dims["dim_supplier"],
                      dims["dim_customer"], dims["dim_date"], carry=("l_shipdate",),
                      skew=warehouse.skew)
    return facts.groupBy(F.col("l_shipdate").alias("ship_date"), "order_header_id").agg(
        F.count(F.lit(1)).alias("line_items"), F.sum("net_amount").alias("net_amount"))


def start_daily_revenue(spark: SparkSession, warehouse: Warehouse, landing: str, output: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None,
                        processing_time: str | None = None):
    """Start the stateful per-day aggregation; returns the ``StreamingQuery``."""
    updates, days = f"{output}/updates", f"{output}/days"

    def write(batch: DataFrame, batch_id: int) -> None:
        # In date order, so that the days of a later batch are found without reading the others.
        batch.repartitionByRange("ship_date").sortWithinPartitions("ship_date").write.mode("overwrite").parquet(
            _batch_path(updates, batch_id))
        written = read_batches(spark, updates, UPDATES)
        changed = written.where(F.col(BATCH_COLUMN) == batch_id).select("ship_date").distinct()
        first, last = changed.agg(F.min("ship_date"), F.max("ship_date")).first()
        if first is not None:
            # At most one row per day of the calendar.
            touched = written.where(F.col("ship_date").between(first, last)).join(F.broadcast(changed), "ship_date")
            daily_revenue(touched).write.mode("overwrite").parquet(_batch_path(days, batch_id))

    writer = (
        daily_pairs(lineitem_stream(spark, landing, max_files_per_trigger), warehouse)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def daily_revenue(updates: DataFrame) -> DataFrame:
    """Per-day totals from the emitted (date, order) updates: the latest of each pair."""
    latest = updates.groupBy("ship_date", "order_header_id").agg(
        F.max_by(F.struct("line_items", "net_amount"), BATCH_COLUMN).alias("_v"))
    return latest.groupBy("ship_date").agg(
        F.sum("_v.line_items").cast("bigint").alias("total_line_items"),
        F.sum("_v.net_amount").cast("decimal(28,2)").alias("total_net_amount"),
        F.count(F.lit(1)).cast("bigint").alias("total_orders"),
    )


def read_daily_revenue(spark: SparkSession, output: str) -> DataFrame:
    """The totals of every day as of the last finished batch, also while the stream runs."""
    totals = ("total_line_items", "total_net_amount", "total_orders")
    latest = read_batches(spark, f"{output}/days", DAYS).groupBy("ship_date").agg(
        F.max_by(F.struct(*totals), BATCH_COLUMN).alias("_v"))
    return latest.select("ship_date", *[F.col(f"_v.{c}").alias(c) for c in totals])


def run_daily_revenue(spark: SparkSession, warehouse: Warehouse, landing: str, output: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume everything available, then return the per-day totals."""
    start_daily_revenue(spark, warehouse, landing, output, checkpoint,
                        max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return read_daily_revenue(spark, output)

"""Streaming loads: many batches, a stop, a replayed batch; equal to the batch load."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmetrics import jobs
from starmetrics.plans import order_metrics
from starmetrics.plans.order_metrics import slice_by
from starmetrics.plans.warehouse import attach_warehouse, fact_rows, with_empty_fact
from starmetrics.streaming import fact_stream
from tests.conftest import data_root

CHUNKS = 4


def landing_files(spark, source_dir):
    """Split the sample lineitem into files in arrival order, written one by one."""
    lines = spark.read.parquet(f"{source_dir}/src_lineitem.parquet")
    # The sample is small, so one ordered window is fine for building test input.
    ranked = lines.withColumn("_chunk", F.ntile(CHUNKS).over(Window.orderBy("l_ingest_ts")))
    folder = tempfile.mkdtemp(prefix="run-")
    paths = []
    for i in range(1, CHUNKS + 1):
        path = os.path.join(folder, f"part-{i}")
        ranked.filter(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def multiset(df):
    return sorted(tuple(r) for r in df.collect())


def test_fact_stream_load_survives_stop_and_replay(spark):
    source_dir = f"{data_root()}/sf0.001"
    wh = jobs.warehouse_for(spark, source_dir)
    chunks = landing_files(spark, source_dir)
    root = tempfile.mkdtemp(prefix="run-")
    landing, quarantine, ckpt = (f"{root}/{n}" for n in ("landing", "quarantine", "ckpt"))
    growing = with_empty_fact(wh, "wh_streamed", f"{root}/warehouse")
    os.makedirs(landing)

    def arrive(i):
        target = os.path.join(landing, f"chunk-{i}")
        os.makedirs(target)
        for name in os.listdir(chunks[i]):
            if name.endswith(".parquet"):
                os.link(os.path.join(chunks[i], name), os.path.join(target, f"{i}-{name}"))

    def run():
        fact_stream.start_fact_stream_load(spark, growing, landing + "/*", quarantine, ckpt,
                                           max_files_per_trigger=1).awaitTermination()

    arrive(0)
    arrive(1)
    run()  # two batches, then the job stops
    assert 0 < growing.table("fact_order_line").count() < wh.table("fact_order_line").count()
    # A crash after the last batch wrote its rows but before it was committed:
    commits = sorted(int(n) for n in os.listdir(f"{ckpt}/commits") if n.isdigit())
    os.remove(f"{ckpt}/commits/{commits[-1]}")
    if os.path.exists(f"{ckpt}/commits/.{commits[-1]}.crc"):
        os.remove(f"{ckpt}/commits/.{commits[-1]}.crc")
    arrive(2)
    arrive(3)
    run()  # replays the uncommitted batch, then loads the new files

    expected = multiset(wh.table("fact_order_line"))
    assert multiset(growing.table("fact_order_line")) == expected
    assert multiset(spark.table("wh_streamed.fact_order_line")) == expected
    assert multiset(attach_warehouse(spark, "wh_streamed", f"{root}/warehouse").table("fact_order_line")) == expected
    dropped = spark.read.parquet(quarantine).drop(fact_stream.BATCH_COLUMN)
    assert multiset(dropped) == multiset(jobs.lineitem_quarantine(spark, source_dir))


def test_days_can_be_read_while_records_arrive(spark):
    source_dir = f"{data_root()}/sf0.001"
    wh = jobs.warehouse_for(spark, source_dir)
    root = tempfile.mkdtemp(prefix="run-")
    loaded, chunks = [], landing_files(spark, source_dir)
    for i, chunk in enumerate(chunks[:2]):
        for name in os.listdir(chunk):
            if name.endswith(".parquet"):
                os.makedirs(f"{root}/landing", exist_ok=True)
                os.link(os.path.join(chunk, name), f"{root}/landing/{i}-{name}")
        fact_stream.start_daily_revenue(spark, wh, f"{root}/landing", f"{root}/totals", f"{root}/ckpt").awaitTermination()
        loaded.append(chunk)
        facts = fact_rows(spark.read.parquet(*loaded), *(wh.table(f"dim_{n}") for n in (
            "order_header", "part", "supplier", "customer", "date")), carry=("l_shipdate",))
        expected = facts.groupBy("l_shipdate").agg(F.count("*"), F.sum("net_amount"), F.count_distinct("order_header_id"))
        assert multiset(fact_stream.read_daily_revenue(spark, f"{root}/totals")) == multiset(expected)


def test_streaming_daily_revenue_matches_the_batch_slice(spark):
    source_dir = f"{data_root()}/sf0.001"
    wh = jobs.warehouse_for(spark, source_dir)
    chunks = landing_files(spark, source_dir)
    root = tempfile.mkdtemp(prefix="run-")
    landing = f"{root}/landing"
    os.makedirs(landing)
    for i, chunk in enumerate(chunks):
        for name in os.listdir(chunk):
            if name.endswith(".parquet"):
                os.link(os.path.join(chunk, name), os.path.join(landing, f"{i}-{name}"))
    daily = fact_stream.run_daily_revenue(spark, wh, landing, f"{root}/totals", f"{root}/ckpt",
                                          max_files_per_trigger=1)
    batch = slice_by(order_metrics.bind_order_metrics(wh.tables()), "Ship Date").select(
        "ship_date", "total_line_items", "total_net_amount", "total_orders")
    assert multiset(daily) == multiset(batch)


def test_stream_reads_a_single_file_or_a_folder(spark):
    source_dir = f"{data_root()}/sf0.001"
    folder = tempfile.mkdtemp(prefix="run-") + "/src_lineitem.parquet"
    spark.read.parquet(f"{source_dir}/src_lineitem.parquet").repartition(3).write.parquet(folder)
    expected = spark.read.parquet(f"{source_dir}/src_lineitem.parquet").count()
    for path in (f"{source_dir}/src_lineitem.parquet", folder):
        root = tempfile.mkdtemp(prefix="run-")
        query = (fact_stream.lineitem_stream(spark, path).writeStream.format("memory")
                 .queryName(f"lines_{os.path.basename(root).replace('-', '_')}")
                 .option("checkpointLocation", f"{root}/ckpt").trigger(availableNow=True).start())
        query.awaitTermination()
        assert spark.table(f"lines_{os.path.basename(root).replace('-', '_')}").count() == expected

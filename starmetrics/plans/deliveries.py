"""Later deliveries of order lines, appended to the stored fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.plans.order_metrics import bind_order_metrics
from starmetrics.plans.star_reports import TOTAL_MONEY
from starmetrics.plans.warehouse import Warehouse


def append_by_arrival_year(warehouse: Warehouse, lineitem: DataFrame) -> DataFrame:
    """Append each year's arrivals, earliest first, and report the whole fact after each.

    The totals come from the metric view, as any reader of the warehouse sees
    them at that moment.  One row per year that has records.
    """
    report, before = [], 0
    arrivals = lineitem.groupBy(F.year("l_ingest_ts").alias("year")).count().orderBy("year").collect()
    for year, records in arrivals:
        warehouse.append_lines(lineitem.where(
            f"l_ingest_ts >= timestamp_ntz'{year:04d}-01-01' and l_ingest_ts < timestamp_ntz'{year + 1:04d}-01-01'"), f"arrivals of {year}")
        lines, orders, net = bind_order_metrics(warehouse.tables()).query(
            measures=["Total Line Items", "Total Orders", "Total Net Amount"]).first()
        report.append((year, records, lines - before, lines, orders, net or 0))
        before = lines
    rows = [(*counts, str(net)) for *counts, net in report]
    return warehouse.spark.createDataFrame(
        rows, "arrival_year int, source_records bigint, appended_rows bigint, fact_rows bigint, total_orders bigint, "
              "total_net_amount string").withColumn("total_net_amount", F.col("total_net_amount").cast(TOTAL_MONEY))

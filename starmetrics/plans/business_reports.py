"""Reports for sales, purchasing and logistics on the stored star.

Each reduces the fact to the grain that it needs before it meets a large
dimension, and counts distinct orders in a way that spreads one busy group over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmetrics.functions.amounts import net_amount
from starmetrics.operators.lookups import bounded_broadcast
from starmetrics.plans.star_reports import TOTAL_MONEY
from starmetrics.plans.warehouse import Warehouse


def _day(warehouse: Warehouse, role: str) -> DataFrame:
    """The calendar in one of its roles: ``<role>_date_id`` and ``<role>_date``."""
    return bounded_broadcast(warehouse.table("dim_date").select(
        F.col("date_id").alias(f"{role}_date_id"), F.col("date_key").alias(f"{role}_date")))


def sales_subtotals(warehouse: Warehouse) -> DataFrame:
    """Lines, orders and net amount by customer region, nation and ship year, with all subtotals.

    ``level`` names what a row stands for: ``year``, ``nation``, ``region`` or
    ``total``.  The total is there even if the fact is empty.  Orders are counted
    anew at every level, since one order can ship in two years.
    """
    levels = ["customer_region", "customer_nation", "ship_year"]
    per_order = (
        warehouse.table("fact_order_line")
        .join(_day(warehouse, "ship"), "ship_date_id")
        .groupBy("customer_id", "order_header_id", F.year("ship_date").alias("ship_year"))
        .agg(F.count("*").alias("lines"), F.sum("net_amount").alias("net"))
        .join(warehouse.table("dim_customer").select(
            "customer_id", F.col("region").alias("customer_region"), F.col("nation").alias("customer_nation")), "customer_id")
        .select(*levels, "order_header_id", "lines", "net")
    )
    # A row without lines, so that an empty fact has a total too.
    nothing = warehouse.spark.range(1).select(
        *[F.lit(None).cast(per_order.schema[c].dataType).alias(c) for c in (*levels, "order_header_id")],
        F.lit(0).cast("bigint").alias("lines"), F.lit(None).cast(per_order.schema["net"].dataType).alias("net"))
    region, nation, year = (F.col(c) for c in levels)
    net, orders = F.sum("net").cast(TOTAL_MONEY), F.count_distinct("order_header_id")
    return (
        per_order.union(nothing).rollup(region, nation, year)
        .agg(F.element_at(F.array(*map(F.lit, ("year", "nation", "region", "total"))),
                          (F.grouping("customer_region") + F.grouping("customer_nation") + F.grouping("ship_year") + 1)
                          .cast("int")).alias("level"),
             F.sum("lines").alias("total_line_items"), orders.alias("total_orders"), net.alias("total_net_amount"))
        .where("level = 'total' or total_line_items > 0")
        .select("level", *levels, "total_line_items", "total_orders", "total_net_amount",
                (F.col("total_net_amount").cast("double") / F.nullif("total_orders", F.lit(0))).alias("average_order_value"))
    )


def supplier_delivery_performance(warehouse: Warehouse) -> DataFrame:
    """How many of each supplier's lines arrive after their commit date, how late, and for how much.

    Lines are summed per supplier id before the supplier's key and name are looked up.
    """
    days = F.datediff("receipt_date", "commit_date")
    per_supplier = (
        warehouse.table("fact_order_line")
        .join(_day(warehouse, "commit"), "commit_date_id").join(_day(warehouse, "receipt"), "receipt_date_id")
        .groupBy("supplier_id")
        .agg(F.count("*").alias("lines"), F.count_if(days > 0).alias("late"),
             F.sum(F.when(days > 0, days)).alias("days"), F.sum(F.when(days > 0, F.col("net_amount"))).alias("net"))
    )
    return (
        per_supplier.join(warehouse.table("dim_supplier").select("supplier_id", "supplier_key", "supplier_name"), "supplier_id")
        .groupBy("supplier_key")
        .agg(F.min("supplier_name").alias("supplier_name"), F.sum("lines").alias("total_line_items"),
             F.sum("late").alias("late_line_items"), (F.sum("late") / F.sum("lines")).alias("late_share"),
             (F.sum("days") / F.nullif(F.sum("late"), F.lit(0))).alias("average_days_late"),
             F.coalesce(F.sum("net"), F.lit(0)).cast(TOTAL_MONEY).alias("late_net_amount"))
    )


def brand_affinity(warehouse: Warehouse) -> DataFrame:
    """For every two brands that share an order: how often, and against chance (``lift``).

    Orders with the same brands are counted together first, so pairs are formed
    once per distinct combination of brands and not once per order.
    """
    combinations = (
        warehouse.table("fact_order_line").select("order_header_id", "part_id").distinct()
        .join(warehouse.table("dim_part").select("part_id", "brand"), "part_id")
        .groupBy("order_header_id").agg(F.array_sort(F.collect_set("brand")).alias("brands"))
        .groupBy("brands").agg(F.count("*").alias("orders"))
    )
    each = combinations.select(F.explode("brands").alias("brand"), "orders").groupBy("brand").agg(F.sum("orders").alias("n"))
    pairs = (
        combinations.select("brands", "orders", F.posexplode("brands").alias("at", "brand_a"))
        .select("brand_a", "orders", F.explode(F.expr("slice(brands, at + 2, size(brands))")).alias("brand_b"))
        .groupBy("brand_a", "brand_b").agg(F.sum("orders").alias("orders_together"))
    )
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        pairs.join(each.select(F.col("brand").alias("brand_a"), F.col("n").alias("orders_a")), "brand_a")
        .join(each.select(F.col("brand").alias("brand_b"), F.col("n").alias("orders_b")), "brand_b")
        .select("brand_a", "brand_b", "orders_together", "orders_a", "orders_b",
                (F.col("orders_together").cast("double") * combinations.agg(F.sum("orders")).scalar() / chance).alias("lift"))
    )


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers by the year of their first order: how many order in each later year, and for how much.

    ``orders`` are the rows of the order header dimension.
    """
    yearly = (
        orders.groupBy("customer_key", F.year("order_date_key").alias("order_year"))
        .agg(F.count("*").alias("orders"), F.sum("order_amount").alias("amount"))
        .withColumn("first_order_year", F.min("order_year").over(Window.partitionBy("customer_key")))
    )
    cohorts = yearly.groupBy("first_order_year", "order_year").agg(
        F.count("*").alias("active_customers"), F.sum("orders").alias("total_orders"),
        F.sum("amount").cast(TOTAL_MONEY).alias("total_order_amount"))
    started = F.max(F.when(F.col("order_year") == F.col("first_order_year"), F.col("active_customers"))).over(
        Window.partitionBy("first_order_year"))
    return cohorts.withColumn("retention_rate", F.col("active_customers") / started)


def goods_in_transit(warehouse: Warehouse) -> DataFrame:
    """Lines, orders and net amount shipped but not yet received, at each month end of the calendar."""
    shipped, received = F.col("ship_date"), F.col("receipt_date")
    month_ends = F.transform(F.sequence(F.trunc("ship_date", "month"), received, F.expr("interval 1 month")), F.last_day)
    open_lines = (
        warehouse.table("fact_order_line")
        .join(_day(warehouse, "ship"), "ship_date_id").join(_day(warehouse, "receipt"), "receipt_date_id")
        .where(shipped < received)
        .select("order_header_id", "net_amount", "receipt_date", F.explode(month_ends).alias("month_end"))
        .where(F.col("month_end") < received)
        .groupBy("month_end")
        .agg(F.count("*").alias("lines"), F.count_distinct("order_header_id").alias("orders"), F.sum("net_amount").alias("net"))
    )
    months = warehouse.table("dim_date").select(F.last_day("date_key").alias("month_end")).distinct()
    return months.join(open_lines, "month_end", "left").select(
        "month_end", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines_in_transit"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders_in_transit"),
        F.coalesce("net", F.lit(0)).cast(TOTAL_MONEY).alias("net_amount_in_transit"))


def current_order_lines(lineitem: DataFrame) -> DataFrame:
    """Every order line once, as its latest record has it, with the number of its versions.

    Exact repeats of a record are one version.  Nothing is looked up or dropped.
    """
    record = F.struct(
        F.col("l_partkey").alias("part_key"), F.col("l_suppkey").alias("supplier_key"),
        F.col("l_quantity").cast("int").alias("quantity"), F.col("l_extendedprice").alias("extended_amount"),
        F.col("l_discount").cast("decimal(5,2)").alias("discount_rate"), F.col("l_tax").cast("decimal(5,2)").alias("tax_rate"),
        net_amount(F.col("l_extendedprice"), F.col("l_discount")).alias("net_amount"),
        F.col("l_shipdate").alias("ship_date"), F.col("l_commitdate").alias("commit_date"),
        F.col("l_receiptdate").alias("receipt_date"), F.col("l_shipmode").alias("ship_mode"))
    return (
        lineitem.groupBy(F.col("l_orderkey").alias("order_key"), F.col("l_linenumber").alias("line_number"))
        .agg(F.max_by(record, "l_ingest_ts").alias("latest"), F.count_distinct("l_ingest_ts").alias("versions"))
        .select("order_key", "line_number", "latest.*", "versions")
    )

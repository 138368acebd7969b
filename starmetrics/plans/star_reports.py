"""Reports straight on the star schema: row counts, quarterly sales, top-k.

Rankings aggregate the fact to the dimension's surrogate key first (a
partial aggregation before any shuffle, so a hot part or customer becomes one
row), then attach the dimension and re-aggregate to the business key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.operators.lookups import bounded_broadcast
from starmetrics.plans.warehouse import TABLES, Warehouse

# Type of a money total: the sum of ``decimal(18,2)`` amounts.  Totals summed
# again from per-key subtotals are cast back to it.
TOTAL_MONEY = "decimal(28,2)"


def row_counts(warehouse: Warehouse, tables=TABLES) -> DataFrame:
    """``table_name, row_count`` of each stored table, sorted by name."""
    frames = [
        warehouse.table(name).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in tables
    ]
    return reduce(DataFrame.unionAll, frames).orderBy("table_name")


def quarterly_sales(warehouse: Warehouse, year: int = 1997, limit: int = 20) -> DataFrame:
    """Net amount, units and distinct orders by ship quarter, customer region and nation.

    One ship year; sorted by quarter, then net amount descending, then region
    and nation, and cut to the first ``limit`` rows.
    """
    days = warehouse.table("dim_date").filter(F.col("year") == year).select("date_id", "year", "quarter")
    # Lines are stored in date order, so the range keeps other years from being read.
    first, last = days.agg(F.min("date_id"), F.max("date_id")).first()
    fact = warehouse.table("fact_order_line").where(F.col("ship_date_id").between(F.lit(first), F.lit(last)))
    calendar = bounded_broadcast(days)
    customers = warehouse.table("dim_customer").select("customer_id", "region", "nation")
    joined = (
        fact.select("ship_date_id", "customer_id", "net_amount", "quantity", "order_header_id")
        .join(calendar, F.col("ship_date_id") == F.col("date_id"), "inner")
        .join(customers, "customer_id", "inner")
    )
    return (
        joined.groupBy("year", "quarter", "region", "nation")
        .agg(
            F.sum("net_amount").alias("total_net_amount"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.count_distinct("order_header_id").alias("order_count"),
        )
        .orderBy(
            F.col("quarter").asc_nulls_first(),
            F.col("total_net_amount").desc_nulls_last(),
            F.col("region").asc_nulls_first(),
            F.col("nation").asc_nulls_first(),
        )
        .limit(limit)
    )


def top_customers_by_net(warehouse: Warehouse, k: int = 100) -> DataFrame:
    """Customers ranked by total net amount, top ``k``; ties by business key.

    Lines are summed per (customer id, order) before the dimension join, so
    the join sees orders, not lines, and the hot customer is pre-aggregated.
    """
    per_order = (
        warehouse.table("fact_order_line")
        .groupBy("customer_id", "order_header_id")
        .agg(F.sum("net_amount").alias("_net"))
    )
    customers = warehouse.table("dim_customer").select("customer_id", "customer_key",
                                                       "customer_name")
    ranked = (
        per_order.join(customers, "customer_id", "inner")
        .groupBy("customer_key")
        .agg(
            F.min("customer_name").alias("customer_name"),
            F.sum("_net").cast(TOTAL_MONEY).alias("total_net_amount"),
            F.count_distinct("order_header_id").alias("total_orders"),
        )
    )
    return ranked.orderBy(F.col("total_net_amount").desc_nulls_last(),
                          F.col("customer_key").asc_nulls_first()).limit(k).select(
        "customer_key", "customer_name", "total_net_amount", "total_orders")


def top_parts_by_quantity(warehouse: Warehouse, k: int = 20) -> DataFrame:
    """Parts ranked by units ordered, top ``k``; ties by business key.

    The fact is summed per part id before the join, so the hot part, holding
    a tenth of all lines, reaches the join as one row.
    """
    per_part = (
        warehouse.table("fact_order_line")
        .groupBy("part_id")
        .agg(F.sum("quantity").alias("_qty"), F.sum("net_amount").alias("_net"))
    )
    parts = warehouse.table("dim_part").select("part_id", "part_key", "part_name", "brand")
    ranked = (
        per_part.join(parts, "part_id", "inner")
        .groupBy("part_key")
        .agg(
            F.min("part_name").alias("part_name"),
            F.min("brand").alias("brand"),
            F.sum("_qty").cast("bigint").alias("total_quantity"),
            F.sum("_net").cast(TOTAL_MONEY).alias("total_net_amount"),
        )
    )
    return ranked.orderBy(F.col("total_quantity").desc_nulls_last(),
                          F.col("part_key").asc_nulls_first()).limit(k).select(
        "part_key", "part_name", "brand", "total_quantity", "total_net_amount")

"""Account for every order-line record of a fact load.

A record that fails a lookup yields no fact row.  These checks give each such
record its first failing reason, in the order the load applies them, so no
line is lost silently:

``unknown_order, unknown_part, unknown_supplier, unknown_customer,
ship_date_outside_calendar, commit_date_outside_calendar,
receipt_date_outside_calendar``

Existence is tested against distinct key sets, so a key with two dimension
rows never multiplies a record here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.operators.lookups import bounded_broadcast
from starmetrics.operators.skew import hot_keys, line_salt, salted_join
from starmetrics.plans.warehouse import LoadSkew

REASONS = (
    "unknown_order",
    "unknown_part",
    "unknown_supplier",
    "unknown_customer",
    "ship_date_outside_calendar",
    "commit_date_outside_calendar",
    "receipt_date_outside_calendar",
)
OUTCOMES = (*REASONS, "loaded")

RECORD_COLUMNS = ("l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_ingest_ts")


def _order_flags(dim_order_header: DataFrame, dim_customer: DataFrame,
                 hot_customers: tuple = ()) -> DataFrame:
    """``_order_key, _has_customer``: one row per known order key."""
    customers = dim_customer.select(F.col("customer_key").alias("_ck")).distinct()
    return (
        salted_join(dim_order_header.select("order_key", "customer_key"), customers, "customer_key",
                    "_ck", hot_customers, "left", salt_from=["order_key"])
        .groupBy(F.col("order_key").alias("_order_key"))
        .agg(F.max(F.col("_ck").isNotNull()).alias("_has_customer"))
    )


def line_outcomes(lineitem: DataFrame, dim_order_header: DataFrame, dim_part: DataFrame,
                  dim_supplier: DataFrame, dim_customer: DataFrame,
                  dim_date: DataFrame, skew: LoadSkew | None = None) -> DataFrame:
    """Each record's identifying columns and ``outcome``: a reason or ``loaded``.

    Hot order, part and supplier keys are salted in their membership joins;
    they are sampled from ``lineitem`` unless ``skew`` is given.
    """
    if skew is None:
        skew = LoadSkew(parts=tuple(hot_keys(lineitem, "l_partkey")),
                        suppliers=tuple(hot_keys(lineitem, "l_suppkey")),
                        orders=tuple(hot_keys(lineitem, "l_orderkey")))
    parts = bounded_broadcast(dim_part.select(F.col("part_key").alias("_pk")).distinct())
    suppliers = bounded_broadcast(dim_supplier.select(F.col("supplier_key").alias("_sk")).distinct())
    days = bounded_broadcast(dim_date.select("date_key").distinct())
    lines = lineitem.select(*RECORD_COLUMNS, "l_shipdate", "l_commitdate", "l_receiptdate",
                            line_salt())
    checked = salted_join(lines, _order_flags(dim_order_header, dim_customer, skew.customers),
                          "l_orderkey", "_order_key", skew.orders, "left", salt_from=["_line_salt"])
    checked = salted_join(checked, parts, "l_partkey", "_pk", skew.parts, "left",
                          salt_from=["_line_salt"])
    checked = salted_join(checked, suppliers, "l_suppkey", "_sk", skew.suppliers, "left",
                          salt_from=["_line_salt"])
    for role in ("ship", "commit", "receipt"):
        covered = days.select(F.col("date_key").alias(f"_{role}_day"))
        checked = checked.join(covered, F.col(f"l_{role}date") == F.col(f"_{role}_day"), "left")

    outcome = (
        F.when(F.col("_order_key").isNull(), "unknown_order")
        .when(F.col("_pk").isNull(), "unknown_part")
        .when(F.col("_sk").isNull(), "unknown_supplier")
        .when(~F.col("_has_customer"), "unknown_customer")
        .when(F.col("_ship_day").isNull(), "ship_date_outside_calendar")
        .when(F.col("_commit_day").isNull(), "commit_date_outside_calendar")
        .when(F.col("_receipt_day").isNull(), "receipt_date_outside_calendar")
        .otherwise("loaded")
    )
    return checked.select(*RECORD_COLUMNS, outcome.alias("outcome"))


def quarantine(outcomes: DataFrame) -> DataFrame:
    """Records that yield no fact row, with their first failing ``reason``."""
    return outcomes.filter(F.col("outcome") != "loaded").select(
        *RECORD_COLUMNS, F.col("outcome").alias("reason"))


def reconciliation(outcomes: DataFrame, fact: DataFrame) -> DataFrame:
    """``outcome, line_records`` for all eight outcomes, plus ``fact_rows``."""
    spark = outcomes.sparkSession
    counted = outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("_n"))
    every = spark.createDataFrame([(o, i) for i, o in enumerate(OUTCOMES)], "outcome string, _pos int")
    full = (
        F.broadcast(every).join(counted, "outcome", "left")
        .select("outcome", F.coalesce("_n", F.lit(0)).cast("bigint").alias("line_records"), "_pos")
    )
    facts = fact.agg(F.count(F.lit(1)).cast("bigint").alias("line_records")).select(
        F.lit("fact_rows").alias("outcome"), "line_records", F.lit(len(OUTCOMES)).alias("_pos"))
    return full.unionByName(facts).orderBy("_pos").drop("_pos")


def calendar_coverage(dim_date: DataFrame, orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """``column_name, outside_rows``: non-null source dates the calendar does not cover.

    Each source is read once and counted by date before the calendar is joined,
    so the join sees one row per column and date.
    """
    days = bounded_broadcast(dim_date.select(F.col("date_key").alias("_day")).distinct())
    columns = {"o_orderdate": orders, "l_shipdate": lineitem, "l_commitdate": lineitem, "l_receiptdate": lineitem}

    def count_by_date(df: DataFrame) -> DataFrame:
        dates = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("_date"))
                          for c, source in columns.items() if source is df])
        return (df.select(F.explode(dates).alias("_d")).select("_d.*").filter(F.col("_date").isNotNull())
                .groupBy("column_name", "_date").agg(F.count(F.lit(1)).alias("_n")))

    outside = (count_by_date(orders).unionByName(count_by_date(lineitem))
               .join(days, F.col("_date") == F.col("_day"), "left_anti")
               .groupBy("column_name").agg(F.sum("_n").alias("_n")))
    every = dim_date.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return F.broadcast(every).join(outside, "column_name", "left").select(
        "column_name", F.coalesce("_n", F.lit(0)).cast("bigint").alias("outside_rows"))


def late_arrival_profile(lineitem: DataFrame, on_time_days: int = 3) -> DataFrame:
    """Arrival delay of order-line records by ship year.

    ``ship_year, line_records, late_records, max_delay_days``: late records
    arrive more than ``on_time_days`` after shipping; the largest delay is
    the lateness a streaming load must allow to drop nothing.  Records
    without a ship date form the null year.
    """
    delay = F.datediff(F.to_date("l_ingest_ts"), F.col("l_shipdate"))
    return (
        lineitem.select(F.year("l_shipdate").alias("ship_year"), delay.alias("_delay"))
        .groupBy("ship_year")
        .agg(
            F.count(F.lit(1)).alias("line_records"),
            F.count(F.when(F.col("_delay") > on_time_days, F.lit(1))).alias("late_records"),
            F.max("_delay").alias("max_delay_days"),
        )
    )


KEY_CLASSES = ("single", "repeated", "corrected")


def duplicate_record_audit(lineitem: DataFrame) -> DataFrame:
    """Order-line keys by how many records and versions they have.

    A key (order, line number) is ``single`` with one record, ``repeated``
    when all its records are identical (redeliveries), and ``corrected`` when
    they differ.  ``key_class, line_keys, records, surplus_records``.

    Versions of a key are told apart by a 64-bit hash of the whole record, so
    the shuffle carries three numbers per record (after map-side counting)
    instead of the records themselves; two different versions of one key
    share a hash with probability about 2**-64.
    """
    # The hash skips nulls, so the null pattern is hashed too.
    nulls = F.array(*[F.col(c).isNull() for c in lineitem.columns])
    version = F.xxhash64(*[F.col(c) for c in lineitem.columns], nulls).alias("_version")
    versions = lineitem.select("l_orderkey", "l_linenumber", version).groupBy(
        "l_orderkey", "l_linenumber", "_version").agg(F.count(F.lit(1)).alias("_copies"))
    per_key = versions.groupBy("l_orderkey", "l_linenumber").agg(
        F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_records"))
    key_class = (F.when(F.col("_records") == 1, "single")
                 .when(F.col("_versions") == 1, "repeated").otherwise("corrected"))
    counted = per_key.groupBy(key_class.alias("key_class")).agg(
        F.count(F.lit(1)).cast("bigint").alias("line_keys"),
        F.sum("_records").cast("bigint").alias("records"),
        F.sum(F.col("_records") - 1).cast("bigint").alias("surplus_records"),
    )
    every = lineitem.sparkSession.createDataFrame([(c,) for c in KEY_CLASSES], "key_class string")
    return F.broadcast(every).join(counted, "key_class", "left").select(
        "key_class",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("line_keys", "records", "surplus_records")])

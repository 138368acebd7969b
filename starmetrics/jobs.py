"""Runnable jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds the raw sources (``src_customer.parquet`` and so on).
Jobs that read the star schema share one warehouse per Spark application and
source folder, built on first use below the cluster's shared folder
(``spark.checkpoint.dir``) and reused by the others.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.functions import amounts
from starmetrics.operators.audits import (
    business_key_repeats,
    foreign_key_violations,
    primary_key_summary,
)
from starmetrics.plans import (
    business_reports,
    deliveries,
    event_metrics,
    load_quality,
    order_metrics,
    star_reports,
    view_store,
)
from starmetrics.plans.dimension_upsert import upsert_dimension_report
from starmetrics.plans.metrics import Dimension
from starmetrics.plans.warehouse import (
    DEFAULT_CALENDAR,
    TABLES,
    Warehouse,
    attach_warehouse,
    build_dim_customer,
    build_dim_date,
    build_dim_order_header,
    build_dim_part,
    build_dim_supplier,
    build_warehouse,
    customer_rows,
    load_report,
    with_empty_fact,
)
from starmetrics.session import shared_dir
from starmetrics.sources.catalog import TableStore
from starmetrics.sources.schemas import BUSINESS_KEYS, FOREIGN_KEYS, PRIMARY_KEYS
from starmetrics.sources.tables import SourceTables
from starmetrics.streaming import fact_stream

_LOCK = threading.Lock()
_WAREHOUSES: dict[tuple, Warehouse] = {}


def _tag(source_dir: str, calendar: tuple[str, str]) -> str:
    return hashlib.sha1(f"{source_dir.rstrip('/')}|{calendar}".encode()).hexdigest()[:12]


def _namespace_tag(spark: SparkSession, source_dir: str, calendar=DEFAULT_CALENDAR) -> str:
    """Differs between applications, which may share a catalog."""
    return _tag(f"{spark.sparkContext.applicationId}|{source_dir.rstrip('/')}", calendar)


def workspace(spark: SparkSession, source_dir: str, calendar=DEFAULT_CALENDAR) -> str:
    """This application's folder for tables derived from ``source_dir``."""
    app = spark.sparkContext.applicationId
    return f"{shared_dir(spark)}/starmetrics/{app}/{_tag(source_dir, calendar)}"


_SOURCES: dict[tuple, SourceTables] = {}
_SOURCES_LOCK = threading.Lock()


def sources(spark: SparkSession, source_dir: str, refresh: bool = False) -> SourceTables:
    """The raw sources of ``source_dir``, shared by the jobs of one application.

    Their files are listed once; ``refresh`` lists them again (a new delivery).
    """
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"))
    with _SOURCES_LOCK:
        if refresh or key not in _SOURCES:
            _SOURCES[key] = SourceTables(spark, source_dir)
        return _SOURCES[key]


def warehouse_for(spark: SparkSession, source_dir: str, calendar=DEFAULT_CALENDAR,
                  rebuild: bool = False) -> Warehouse:
    """The application's star schema for ``source_dir``, built on first use.

    ``rebuild`` lists the sources again and replaces every table.
    """
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), tuple(calendar))
    with _LOCK:
        built = _WAREHOUSES.get(key)
        if built is not None and not rebuild:
            return built
        namespace = f"starmetrics_{_namespace_tag(spark, source_dir, calendar)}"
        built = build_warehouse(spark, sources(spark, source_dir, refresh=rebuild), namespace,
                                f"{workspace(spark, source_dir, calendar)}/warehouse",
                                tuple(calendar))
        _WAREHOUSES[key] = built
        return built


def open_stored_warehouse(spark: SparkSession, source_dir: str, location: str, namespace: str,
                          calendar=DEFAULT_CALENDAR) -> Warehouse:
    """Let this application's jobs on ``source_dir`` read a build stored earlier at ``location``.

    They then read no source, unless they check the load itself.
    """
    opened = attach_warehouse(spark, namespace, location, tuple(calendar))
    with _LOCK:
        _WAREHOUSES[(spark.sparkContext.applicationId, source_dir.rstrip("/"), tuple(calendar))] = opened
    return opened


def build_named_warehouse(spark: SparkSession, source_dir: str, location: str, namespace: str,
                          calendar=DEFAULT_CALENDAR) -> DataFrame:
    """Build the star schema in a chosen place, for this application's jobs and for later ones.

    Returns source and loaded rows of every table.
    """
    src = sources(spark, source_dir, refresh=True)
    built = build_warehouse(spark, src, namespace, location, tuple(calendar))
    with _LOCK:
        _WAREHOUSES[(spark.sparkContext.applicationId, source_dir.rstrip("/"), DEFAULT_CALENDAR)] = built
    return load_report(built, src)


def metric_query(spark: SparkSession, source_dir: str, dimensions=(), measures=(), where: str | None = None,
                 order_by=(), limit: int | None = None) -> DataFrame:
    """Any measures by any dimensions of the order metric view."""
    return _view(spark, source_dir).query(dimensions, measures, where, order_by, limit)


def _view(spark: SparkSession, source_dir: str):
    wh = warehouse_for(spark, source_dir)
    return order_metrics.bind_order_metrics(wh.tables(), wh.rollups(order_metrics.STORED_GRAINS))


def _outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse_for(spark, source_dir)
    return load_quality.line_outcomes(
        sources(spark, source_dir)["lineitem"], wh.table("dim_order_header"),
        wh.table("dim_part"), wh.table("dim_supplier"), wh.table("dim_customer"),
        wh.table("dim_date"), skew=wh.skew)


# -- warehouse build and its tables ------------------------------------------
def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build (or rebuild, replacing) the star schema and report source and loaded rows."""
    wh = warehouse_for(spark, source_dir, rebuild=True)
    return load_report(wh, sources(spark, source_dir))


def calendar_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The day calendar for the default bounds.

    Its side report, the non-null order, ship, commit and receipt dates the
    calendar does not cover, is stored as table ``calendar_coverage`` of the
    calendar's own store.
    """
    calendar = build_dim_date(spark, *DEFAULT_CALENDAR)
    src = sources(spark, source_dir)
    store = TableStore(spark, f"starmetrics_calendar_{_namespace_tag(spark, source_dir)}",
                       f"{workspace(spark, source_dir)}/calendar")
    store.ensure_namespace()
    store.replace("calendar_coverage",
                  load_quality.calendar_coverage(calendar, src["orders"], src["lineitem"]))
    return calendar


def calendar_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-null order, ship, commit and receipt dates the default calendar misses."""
    src = sources(spark, source_dir)
    return load_quality.calendar_coverage(build_dim_date(spark, *DEFAULT_CALENDAR),
                                         src["orders"], src["lineitem"])


def customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers with nation and region names and surrogate ids."""
    src = sources(spark, source_dir)
    return build_dim_customer(src["customer"], src["nation"], src["region"])


def part_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct parts with surrogate ids."""
    return build_dim_part(sources(spark, source_dir)["part"])


def supplier_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct suppliers with nation and region names and surrogate ids."""
    src = sources(spark, source_dir)
    return build_dim_supplier(src["supplier"], src["nation"], src["region"])


def order_header_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct order headers with surrogate ids; customer and date stay business values."""
    return build_dim_order_header(sources(spark, source_dir)["orders"])


def order_line_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored fact: every record matched through the seven lookups."""
    return warehouse_for(spark, source_dir).table("fact_order_line")


def line_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net, discount and gross amounts of every raw record, rounded per line."""
    li = sources(spark, source_dir)["lineitem"]
    price, discount, tax = F.col("l_extendedprice"), F.col("l_discount"), F.col("l_tax")
    return li.select(
        "l_orderkey", "l_linenumber", "l_ingest_ts",
        amounts.net_amount(price, discount).alias("net_amount"),
        amounts.discount_amount(price, discount).alias("discount_amount"),
        amounts.gross_revenue(price, tax, discount).alias("gross_revenue"),
    )


def fact_load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded and dropped records by first failing reason, plus the fact row count."""
    wh = warehouse_for(spark, source_dir)
    return load_quality.reconciliation(_outcomes(spark, source_dir), wh.table("fact_order_line"))


def lineitem_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the records the fact load drops, with their reason, and return them."""
    wh = warehouse_for(spark, source_dir)
    return wh.store.replace("lineitem_quarantine",
                            load_quality.quarantine(_outcomes(spark, source_dir)))


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late order-line records and the longest arrival delay per ship year."""
    return load_quality.late_arrival_profile(sources(spark, source_dir)["lineitem"])


def duplicate_record_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-line keys that are single, redelivered or corrected, with record counts."""
    return load_quality.duplicate_record_audit(sources(spark, source_dir)["lineitem"])


# -- audits and star reports ---------------------------------------------------
def warehouse_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the six stored warehouse tables, sorted by name."""
    return star_reports.row_counts(warehouse_for(spark, source_dir))


def primary_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null keys, repeated key values and surplus rows of each table's primary key."""
    wh = warehouse_for(spark, source_dir)
    frames = [primary_key_summary(t, wh.table(t), PRIMARY_KEYS[t]) for t in TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def business_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business keys held by two or more rows of an entity dimension."""
    wh = warehouse_for(spark, source_dir)
    frames = [business_key_repeats(t, wh.table(t), k) for t, k in BUSINESS_KEYS.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def foreign_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose foreign key has no parent row, per declared constraint."""
    wh = warehouse_for(spark, source_dir)
    constraints = {name: (col, wh.table(parent), key)
                   for name, (col, parent, key) in FOREIGN_KEYS.items()}
    return foreign_key_violations(wh.table("fact_order_line"), constraints)


def quarterly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net amount, units and orders by ship quarter, customer region and nation for 1997.

    The first 20 rows by quarter, then net amount descending.
    """
    return star_reports.quarterly_sales(warehouse_for(spark, source_dir))


def top_customers_by_net(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 customers with the largest total net amount."""
    return star_reports.top_customers_by_net(warehouse_for(spark, source_dir))


def top_parts_by_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 parts with the most units ordered."""
    return star_reports.top_parts_by_quantity(warehouse_for(spark, source_dir))


# -- metric view queries -----------------------------------------------------------
def regional_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue, orders and order value by customer region for ship year 1997."""
    return order_metrics.regional_revenue(_view(spark, source_dir))


def metric_view_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The star as one wide row set: the 24 view dimensions plus the measure inputs."""
    return order_metrics.view_rows(_view(spark, source_dir))


def metric_grand_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """All thirteen order measures over every fact row."""
    return order_metrics.grand_totals(_view(spark, source_dir))


def metric_five_dimension_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """All thirteen measures by region, ship year, brand, supplier region and status."""
    return order_metrics.five_dimension_query(_view(spark, source_dir))


def metric_derived_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average order value and discount percentage by market segment."""
    return order_metrics.derived_measures(_view(spark, source_dir))


def metric_filtered_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures by ship month for retail customers' weekend shipments in 1997."""
    return order_metrics.filtered_query(_view(spark, source_dir))


def metric_synonym_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The segment and ship year order value question asked through synonyms."""
    return order_metrics.synonym_query(_view(spark, source_dir))


def metric_display_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net amount and orders by customer nation and region, labelled by display name."""
    return order_metrics.display_name_query(_view(spark, source_dir))


def metric_query_any_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """One mixed request: measures, dimensions, a filter, an order and a limit."""
    return order_metrics.any_grain_example(_view(spark, source_dir))


def format_number_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grand totals of the number-formatted measures as display strings."""
    return order_metrics.formatted_totals(_view(spark, source_dir), order_metrics.NUMBER_MEASURES)


def format_currency_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grand totals of the currency-formatted measures as dollar strings."""
    return order_metrics.formatted_totals(_view(spark, source_dir),
                                          order_metrics.CURRENCY_MEASURES)


def format_percentage_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grand totals of the percentage-formatted measures as percent strings."""
    return order_metrics.formatted_totals(_view(spark, source_dir),
                                          order_metrics.PERCENTAGE_MEASURES)


def formatted_region_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All thirteen measures by customer region, labelled and formatted."""
    return order_metrics.formatted_region_report(_view(spark, source_dir))


def approx_orders_by_region_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct orders and exact net amount by customer region and ship year."""
    return order_metrics.approx_orders_by_region_year(_view(spark, source_dir))


def commit_receipt_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and net amount by commit year and receipt year."""
    return order_metrics.commit_receipt_years(_view(spark, source_dir))


def nation_pair_trade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net amount, lines and orders for each customer nation and supplier nation pair."""
    return order_metrics.nation_pair_trade(_view(spark, source_dir))


def segment_priority_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, net amount and order value by market segment and order priority."""
    return order_metrics.segment_priority_matrix(_view(spark, source_dir))


def brand_year_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and net amount by brand and ship year."""
    return order_metrics.brand_year_trend(_view(spark, source_dir))


def clerk_year_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and net amount by clerk and ship year."""
    return order_metrics.clerk_year_activity(_view(spark, source_dir))


def ship_mode_quarter_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and units by ship mode, ship year and ship quarter."""
    return order_metrics.ship_mode_quarter_mix(_view(spark, source_dir))


def ship_year_month_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, lines, units and amounts by ship year and month."""
    return order_metrics.ship_year_month_trend(_view(spark, source_dir))


def weekend_share_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekend and weekday lines, net amount and orders by customer region."""
    return order_metrics.weekend_share_by_region(_view(spark, source_dir))


def event_metric_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event counts, users and value by event type and day, from the event metric view."""
    events = spark.read.parquet(f"{source_dir.rstrip('/')}/events.parquet")
    return event_metrics.events_by_type_and_day(event_metrics.bind_event_metrics(events))


def _slice(dimension: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return order_metrics.slice_by(_view(spark, source_dir), dimension)

    job.__name__ = "by_" + dimension.lower().replace(" ", "_")
    job.__doc__ = f"The six core order measures by {dimension}, across every fact row."
    return job


by_order_header_id = _slice("Order Header ID")
by_line_number = _slice("Line Number")
by_ship_mode = _slice("Ship Mode")
by_customer_name = _slice("Customer Name")
by_market_segment = _slice("Market Segment")
by_customer_nation = _slice("Customer Nation")
by_customer_region = _slice("Customer Region")
by_ship_year = _slice("Ship Year")
by_ship_quarter = _slice("Ship Quarter")
by_ship_month = _slice("Ship Month")
by_ship_date = _slice("Ship Date")
by_ship_weekday = _slice("Ship Weekday")
by_ship_is_weekend = _slice("Ship Is Weekend")
by_part_name = _slice("Part Name")
by_brand = _slice("Brand")
by_part_type = _slice("Part Type")
by_part_size = _slice("Part Size")
by_container = _slice("Container")
by_supplier_name = _slice("Supplier Name")
by_supplier_nation = _slice("Supplier Nation")
by_supplier_region = _slice("Supplier Region")
by_order_status = _slice("Order Status")
by_order_priority = _slice("Order Priority")
by_clerk_name = _slice("Clerk Name")


# -- sales, purchasing and logistics ---------------------------------------------
def metric_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and net amount by customer region, nation and ship year, with subtotals and a total."""
    return business_reports.sales_subtotals(warehouse_for(spark, source_dir))


def supplier_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share, delay and value of each supplier's lines received after their commit date."""
    return business_reports.supplier_delivery_performance(warehouse_for(spark, source_dir))


def brand_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brands that are ordered together, and how much more often than chance."""
    return business_reports.brand_affinity(warehouse_for(spark, source_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by the year of their first order, followed through the later years."""
    return business_reports.customer_cohort_retention(warehouse_for(spark, source_dir).table("dim_order_header"))


def current_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order line once, in its latest delivered version."""
    return business_reports.current_order_lines(sources(spark, source_dir)["lineitem"])


def stored_warehouse_in_transit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goods in transit at each month end, reported by a second session from a stored warehouse.

    The calendar runs to the end of 1999, so that receipts of the last orders are on it.
    """
    calendar = ("1992-01-01", "1999-12-31")
    built = warehouse_for(spark, source_dir, calendar)
    later = attach_warehouse(spark.newSession(), built.store.namespace, built.store.location, calendar)
    return business_reports.goods_in_transit(later)


def metric_view_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the order view by name, replace it by one with more years, and list what a later session opens."""
    place = f"{workspace(spark, source_dir)}/views"
    namespace = f"starmetrics_views_{_namespace_tag(spark, source_dir)}"
    view = order_metrics.order_metric_view(extended=False)
    store = TableStore(spark, namespace, place)
    view_store.save_view(store, "orders", view)
    view_store.save_view(store, "orders", view.with_dimensions(
        Dimension("Commit Year", "commit_date.year"), Dimension("Receipt Year", "receipt_date.year")))
    opened = view_store.open_view(TableStore(spark.newSession(), namespace, place), "orders")
    return view_store.dimension_contents(opened.bind(warehouse_for(spark, source_dir).tables()))


# -- incremental and streaming loads ---------------------------------------------
def customer_dimension_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh a customer dimension from the later delivery src_customer_delivery.

    The dimension of src_customer is stored in a store of its own, so reports on
    the warehouse go on reading theirs.
    """
    src = sources(spark, source_dir)
    store = TableStore(spark, f"starmetrics_customers_{_namespace_tag(spark, source_dir)}",
                       f"{workspace(spark, source_dir)}/customers")
    store.ensure_namespace()
    store.replace("dim_customer", build_dim_customer(src["customer"], src["nation"], src["region"]))
    return upsert_dimension_report(
        store, "dim_customer", customer_rows(src.delivery("customer"), src["nation"], src["region"]))


def fact_delivery_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the order lines year by year as they arrived, and report the fact after each delivery."""
    growing = with_empty_fact(warehouse_for(spark, source_dir),
                              f"starmetrics_deliveries_{_namespace_tag(spark, source_dir)}",
                              f"{workspace(spark, source_dir)}/deliveries")
    return deliveries.append_by_arrival_year(growing, sources(spark, source_dir)["lineitem"])


def fact_stream_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream src_lineitem into the fact of a warehouse that starts without lines, and return the fact.

    A later call goes on where the last one stopped.
    """
    built = warehouse_for(spark, source_dir)
    root = f"{workspace(spark, source_dir)}/stream-load/{built.build}"
    name = f"starmetrics_stream_{_namespace_tag(spark, source_dir)}_{built.build}"
    try:
        growing = attach_warehouse(spark, name, f"{root}/warehouse")
    except FileNotFoundError:
        growing = with_empty_fact(built, name, f"{root}/warehouse")
    return fact_stream.run_fact_stream_load(
        spark, growing, sources(spark, source_dir).path("lineitem"), f"{root}/lineitem_quarantine", f"{root}/_checkpoint")


def streaming_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-ship-date totals maintained from the src_lineitem stream."""
    wh = warehouse_for(spark, source_dir)
    root = f"{workspace(spark, source_dir)}/stream-daily/{wh.build}"
    return fact_stream.run_daily_revenue(
        spark, wh, sources(spark, source_dir).path("lineitem"), f"{root}/totals",
        f"{root}/_checkpoint")

"""Build the order-line star schema from raw sources.

Five dimensions (a generated calendar, customer, part, supplier and order
header) and one fact table with seven foreign keys.  Dimensions are the
distinct rows of their sources with a generated surrogate key; the fact takes
every order-line record through seven inner key lookups, with no
deduplication, and computes its money amounts per line.

Scale notes for the fact load:

* The three calendar lookups run first.  The calendar is bounded by its
  parameters and is broadcast, so lines outside it are dropped before any
  shuffle.
* Parts and suppliers come next, as pairs of key and id, which are broadcast up
  to a bound.  Orders come last: lines then move once, and the lines of an order
  end up in one file, so that sums by order need few rows in later shuffles.
* The customer of a line is found at order grain: order headers are joined to
  customers first (a shuffle of orders, not of lines), so the hot customer
  weighs on an order-sized join instead of a line-sized one.
* Hot keys (parts, suppliers, orders of the lines; customers of the orders)
  are found by sampling and salted in their lookups, so no single task
  receives a hot key's rows; other skew is left to adaptive execution.
"""

from __future__ import annotations

import hashlib
import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.functions import amounts, calendar
from starmetrics.operators.lookups import bounded_broadcast, lookup_dates, lookup_key, with_geography
from starmetrics.operators.skew import hot_keys, line_salt
from starmetrics.operators.surrogate_keys import with_surrogate_key
from starmetrics.plans.rollups import Rollups
from starmetrics.sources.catalog import Build, Layout, TableStore
from starmetrics.sources.schemas import MONEY, RATE, WAREHOUSE_SCHEMAS
from starmetrics.sources.tables import SourceTables, conform

DEFAULT_CALENDAR = ("1992-01-01", "1998-12-31")

DIMENSIONS = ("dim_date", "dim_customer", "dim_part", "dim_supplier", "dim_order_header")
TABLES = (*DIMENSIONS, "fact_order_line")


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def build_dim_date(spark: SparkSession, start: str | dt.date = DEFAULT_CALENDAR[0],
                   end: str | dt.date = DEFAULT_CALENDAR[1]) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    ``date_id`` is the 1-based day number from ``start``, the same as a rank of
    the dates, so the same bounds give the same ids.  The days are generated
    with a distributed range, not a single array.
    """
    first, last = _as_date(start), _as_date(end)
    days = max((last - first).days + 1, 0)
    day = F.date_add(F.lit(first), F.col("id").cast("int"))
    parts = calendar.date_parts(F.col("date_key"))
    frame = spark.range(0, days).select((F.col("id") + 1).alias("date_id"), day.alias("date_key"))
    return conform(
        frame.select(
            "date_id",
            "date_key",
            F.col("date_key").alias("full_date"),
            *[col.alias(name) for name, col in parts.items()],
            calendar.weekday_name(F.col("date_key")).alias("weekday_name"),
            calendar.is_weekend(F.col("date_key")).alias("is_weekend"),
        ),
        WAREHOUSE_SCHEMAS["dim_date"],
    )


def _dimension(rows: DataFrame, name: str) -> DataFrame:
    """Distinct rows with a surrogate id ranked by business key, then the other columns."""
    schema = WAREHOUSE_SCHEMAS[name]
    id_col = schema.fields[0].name
    typed = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields[1:]])
    return conform(with_surrogate_key(typed, id_col, distinct=True), schema)


def build_dim_customer(customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Distinct customers with nation and region names; unplaced customers are left out."""
    return _dimension(customer_rows(customer, nation, region), "dim_customer")


def customer_rows(customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """The rows of the customer dimension, without ids."""
    return with_geography(customer, "c_nationkey", nation, region).select(
        F.col("c_custkey").alias("customer_key"),
        F.col("c_name").alias("customer_name"),
        F.col("c_mktsegment").alias("market_segment"),
        F.col("c_phone").alias("phone"),
        F.col("c_acctbal").alias("account_balance"),
        "nation",
        "region",
    )


def build_dim_part(part: DataFrame) -> DataFrame:
    """Distinct parts; rows differing in any carried column all stay."""
    return _dimension(
        part.select(
            F.col("p_partkey").alias("part_key"),
            F.col("p_name").alias("part_name"),
            F.col("p_brand").alias("brand"),
            F.col("p_type").alias("part_type"),
            F.col("p_size").alias("part_size"),
            F.col("p_container").alias("container"),
            F.col("p_retailprice").alias("retail_price"),
        ),
        "dim_part",
    )


def build_dim_supplier(supplier: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Distinct suppliers with nation and region names; unplaced suppliers are left out."""
    placed = with_geography(supplier, "s_nationkey", nation, region)
    return _dimension(
        placed.select(
            F.col("s_suppkey").alias("supplier_key"),
            F.col("s_name").alias("supplier_name"),
            F.col("s_phone").alias("phone"),
            F.col("s_acctbal").alias("account_balance"),
            "nation",
            "region",
        ),
        "dim_supplier",
    )


def build_dim_order_header(orders: DataFrame) -> DataFrame:
    """Distinct orders; customer and order date stay business values (no join)."""
    return _dimension(
        orders.select(
            F.col("o_orderkey").alias("order_key"),
            F.col("o_custkey").alias("customer_key"),
            F.col("o_orderstatus").alias("order_status"),
            F.col("o_totalprice").alias("order_amount"),
            F.col("o_orderdate").alias("order_date_key"),
            F.col("o_orderpriority").alias("order_priority"),
            F.col("o_clerk").alias("clerk_name"),
            F.col("o_shippriority").alias("ship_priority"),
        ),
        "dim_order_header",
    )


def order_customers(dim_order_header: DataFrame, dim_customer: DataFrame,
                    hot_customers: Sequence = ()) -> DataFrame:
    """``order_key, order_header_id, customer_id`` for orders whose customer exists."""
    return lookup_key(
        dim_order_header.select("order_key", "order_header_id", "customer_key"),
        dim_customer,
        "customer_key",
        "customer_key",
        ["customer_id"],
        hot=hot_customers,
        salt_from=["order_header_id"],
    ).drop("customer_key")


_LINE_COLUMNS = (
    "l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_quantity", "l_extendedprice",
    "l_discount", "l_tax", "l_shipdate", "l_commitdate", "l_receiptdate", "l_shipmode",
)


def fact_rows(lineitem: DataFrame, dim_order_header: DataFrame, dim_part: DataFrame,
              dim_supplier: DataFrame, dim_customer: DataFrame, dim_date: DataFrame,
              carry: tuple[str, ...] = (), skew: LoadSkew | None = None) -> DataFrame:
    """Fact rows of ``lineitem`` through the seven lookups; works on streams too.

    ``carry`` names extra source columns kept after the fact columns; ``skew``
    lists hot keys to salt (see ``detect_load_skew``).
    """
    skew = skew or LoadSkew()
    extra = [c for c in carry if c not in _LINE_COLUMNS]
    # The salt differs between identical, redelivered records of a hot order.
    lines = lineitem.select(*_LINE_COLUMNS, *extra, line_salt())
    dated = lookup_dates(
        lines,
        dim_date,
        {
            "ship_date_id": "l_shipdate",
            "commit_date_id": "l_commitdate",
            "receipt_date_id": "l_receiptdate",
        },
    )
    line_id = ["_line_salt"]
    with_part = lookup_key(dated, bounded_broadcast(dim_part.select("part_key", "part_id")),
                           "l_partkey", "part_key", ["part_id"], hot=skew.parts, salt_from=line_id)
    supplied = lookup_key(with_part, bounded_broadcast(dim_supplier.select("supplier_key", "supplier_id")),
                          "l_suppkey", "supplier_key", ["supplier_id"], hot=skew.suppliers, salt_from=line_id)
    matched = lookup_key(supplied, order_customers(dim_order_header, dim_customer, skew.customers),
                         "l_orderkey", "order_key", ["order_header_id", "customer_id"],
                         hot=skew.orders, salt_from=line_id)
    price, discount, tax = F.col("l_extendedprice"), F.col("l_discount"), F.col("l_tax")
    return matched.select(
        "order_header_id",
        F.col("l_linenumber").alias("line_number"),
        "part_id",
        "supplier_id",
        "customer_id",
        price.cast(MONEY).alias("extended_amount"),
        discount.cast(RATE).alias("discount_rate"),
        amounts.net_amount(price, discount).alias("net_amount"),
        tax.cast(RATE).alias("tax_rate"),
        amounts.discount_amount(price, discount).alias("discount_amount"),
        amounts.gross_revenue(price, tax, discount).alias("gross_revenue"),
        F.col("l_quantity").cast("int").alias("quantity"),
        "ship_date_id",
        "commit_date_id",
        "receipt_date_id",
        F.col("l_shipmode").alias("ship_mode"),
        *carry,
    )


@dataclass(frozen=True)
class LoadSkew:
    """Hot business keys of a fact load, salted in their lookups."""

    parts: tuple = ()
    suppliers: tuple = ()
    customers: tuple = ()
    orders: tuple = ()


def detect_load_skew(lineitem: DataFrame, dim_order_header: DataFrame) -> LoadSkew:
    """Sample the lookup keys for hot parts, suppliers, orders and ordering customers.

    A hot order comes from mass redelivery of its records.
    """
    return LoadSkew(
        parts=tuple(hot_keys(lineitem, "l_partkey")),
        suppliers=tuple(hot_keys(lineitem, "l_suppkey")),
        customers=tuple(hot_keys(dim_order_header, "customer_key")),
        orders=tuple(hot_keys(lineitem, "l_orderkey")),
    )


def build_fact_order_line(lineitem: DataFrame, dim_order_header: DataFrame,
                          dim_part: DataFrame, dim_supplier: DataFrame,
                          dim_customer: DataFrame, dim_date: DataFrame,
                          skew: LoadSkew | None = None) -> DataFrame:
    """Every order-line record matched through seven inner lookups, no deduplication.

    Hot keys are detected from samples unless ``skew`` is given.
    """
    if skew is None:
        skew = detect_load_skew(lineitem, dim_order_header)
    return conform(
        fact_rows(lineitem, dim_order_header, dim_part, dim_supplier, dim_customer, dim_date,
                  skew=skew),
        WAREHOUSE_SCHEMAS["fact_order_line"],
    )


@dataclass
class Warehouse:
    """A stored star schema: five dimensions and the order-line fact."""

    store: TableStore
    calendar: tuple[str, str] = DEFAULT_CALENDAR
    skew: LoadSkew | None = None
    stored: Build = field(default_factory=lambda: Build({}))
    _frames: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    _rollups: dict[tuple, Rollups] = field(default_factory=dict, repr=False)

    @property
    def build(self) -> str:
        """A name for this build, different for every build of a location."""
        return hashlib.sha1(repr([self.stored.versions[name] for name in DIMENSIONS]).encode()).hexdigest()[:12]

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    def table(self, name: str) -> DataFrame:
        """The table as this build stored it, also while a later build replaces it."""
        if name not in self._frames:
            version, *appended = self.stored.parts(name)
            self._frames[name] = self.store.open_version(version, WAREHOUSE_SCHEMAS[name], *appended)
        return self._frames[name]

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLES}

    def rollups(self, grains: tuple[tuple[str, ...], ...]) -> Rollups:
        """Aggregates of these tables by the dimensions of a metric view; appended lines call for new ones."""
        made_from = tuple(part for name in TABLES for part in self.stored.parts(name))
        return self._rollups.setdefault((made_from, grains), Rollups(self.store, made_from, grains))

    def append_lines(self, lineitem: DataFrame, batch: str) -> None:
        """Load a further delivery of order lines into the stored fact; rows already there stay.

        ``batch`` names the delivery: loading it again adds nothing.
        """
        self.append_facts(build_fact_order_line(
            lineitem, *map(self.table, ("dim_order_header", "dim_part", "dim_supplier", "dim_customer", "dim_date")),
            skew=self.skew), batch)

    def append_facts(self, rows: DataFrame, batch: str) -> None:
        """Add fact rows, looked up in this build's dimensions, unless their batch is there already."""
        self._must_be_newest()
        self._show(self.store.append("fact_order_line", rows, batch, WAREHOUSE_SCHEMAS, IN_DATE_ORDER))

    def merge_appended(self, layout: Layout | None = None) -> None:
        """Rewrite the fact and its many appended batches as one table; none of them can be loaded again."""
        self._must_be_newest()
        self._show(self.store.merge_batches("fact_order_line", WAREHOUSE_SCHEMAS, layout or IN_DATE_ORDER))

    def _must_be_newest(self) -> None:
        newest = self.store.newest_build().versions
        if any(newest[name] != self.stored.versions[name] for name in DIMENSIONS):
            raise RuntimeError("a later build has replaced this warehouse; attach it again before appending")

    def _show(self, build: Build) -> None:
        self.stored = build
        self._frames.pop("fact_order_line", None)


# Source read for each stored table's ``source_rows``; the calendar has none.
_SOURCE_OF = {
    "dim_date": None,
    "dim_customer": "customer",
    "dim_part": "part",
    "dim_supplier": "supplier",
    "dim_order_header": "orders",
    "fact_order_line": "lineitem",
}


# Lines in the order of their ship dates within each file: a query over some days
# skips the row groups and pages of all others, and the load needs no further shuffle.
IN_DATE_ORDER = Layout(sort_by=("ship_date_id",))

# Fact layout for large deliveries: one partition per ship day, so queries
# that filter the ship-date calendar (a ship year, a month) read only the
# matching days through dynamic partition pruning.
PARTITIONED_BY_SHIP_DATE = Layout(partition_by=("ship_date_id",))


def order_bucketing(buckets: int) -> dict[str, Layout]:
    """Co-bucket the fact and the order header on ``order_header_id``.

    With the same bucket count on both sides, joins between them (every
    order-header dimension of the metric view) read matching buckets and
    need no shuffle of either table.
    """
    layout = Layout(bucket_by=("order_header_id",), buckets=buckets)
    return {"dim_order_header": layout, "fact_order_line": layout}


def build_warehouse(spark: SparkSession, sources: SourceTables, namespace: str, location: str,
                    calendar_bounds: tuple[str, str] = DEFAULT_CALENDAR,
                    fact_layout: Layout | None = None,
                    layouts: dict[str, Layout] | None = None) -> Warehouse:
    """Build and store the five dimensions, then the fact from the stored dimensions.

    Every table is replaced as a whole (never appended), and all six are
    published together once the last one is written: a run that stops earlier
    changes nothing for readers, and the fact's ids always refer to the
    dimension rows of the same build.  ``fact_layout``
    partitions or buckets the stored fact (for example
    ``PARTITIONED_BY_SHIP_DATE`` on large deliveries) and ``layouts`` sets the
    layout of any table by name (for example ``order_bucketing(n)``); by
    default the fact is in date order and every other table plain.
    """
    layouts = {"fact_order_line": IN_DATE_ORDER, **(layouts or {})}
    if fact_layout is not None:
        layouts["fact_order_line"] = fact_layout
    store = TableStore(spark, namespace, location)
    store.ensure_namespace()
    start, end = calendar_bounds
    nation, region = sources["nation"], sources["region"]
    dimensions = {
        "dim_date": lambda: build_dim_date(spark, start, end),
        "dim_customer": lambda: build_dim_customer(sources["customer"], nation, region),
        "dim_part": lambda: build_dim_part(sources["part"]),
        "dim_supplier": lambda: build_dim_supplier(sources["supplier"], nation, region),
        "dim_order_header": lambda: build_dim_order_header(sources["orders"]),
    }
    # The dimensions are independent: submit their jobs side by side so that
    # small dimensions do not leave the cluster idle.
    with ThreadPoolExecutor(max_workers=len(dimensions)) as pool:
        futures = [pool.submit(lambda n=name, b=build: store.write_version(
            n, b(), layouts.get(n))) for name, build in dimensions.items()]
        versions = dict(zip(dimensions, [future.result() for future in futures]))
    stored = {name: store.open_version(version, WAREHOUSE_SCHEMAS[name])
              for name, version in versions.items()}
    lineitem = sources["lineitem"]
    skew = detect_load_skew(lineitem, stored["dim_order_header"])
    fact = build_fact_order_line(lineitem, stored["dim_order_header"], stored["dim_part"],
                                 stored["dim_supplier"], stored["dim_customer"],
                                 stored["dim_date"], skew=skew)
    versions["fact_order_line"] = store.write_version("fact_order_line", fact,
                                                      layouts.get("fact_order_line"))
    build = Build(versions)
    store.publish(build, WAREHOUSE_SCHEMAS)
    return Warehouse(store, calendar_bounds, skew, build)


def with_empty_fact(warehouse: Warehouse, namespace: str, location: str) -> Warehouse:
    """A new warehouse on the stored dimensions of another, with a fact of its own that has no rows yet."""
    store = TableStore(warehouse.spark, namespace, location)
    store.ensure_namespace()
    nothing = warehouse.spark.createDataFrame([], WAREHOUSE_SCHEMAS["fact_order_line"])
    build = Build({**warehouse.stored.versions, "fact_order_line": store.write_version("fact_order_line", nothing)})
    store.publish(build, WAREHOUSE_SCHEMAS)
    return Warehouse(store, warehouse.calendar, warehouse.skew, build)


def attach_warehouse(spark: SparkSession, namespace: str, location: str,
                     calendar_bounds: tuple[str, str] = DEFAULT_CALENDAR) -> Warehouse:
    """Open a warehouse stored earlier at ``location`` in this session's catalog.

    All tables are those of the newest published build.  Tables with a physical
    layout need the catalog that holds them.
    """
    store = TableStore(spark, namespace, location)
    store.ensure_namespace()
    build = store.newest_build()
    for name in build.versions:
        version, *appended = build.parts(name)
        store.point(name, version, WAREHOUSE_SCHEMAS[name], *appended)
    return Warehouse(store, calendar_bounds, stored=build)


def load_report(warehouse: Warehouse, sources: SourceTables) -> DataFrame:
    """``table_name, source_rows, loaded_rows`` for the six stored tables.

    Source and loaded counts are computed as one-row aggregates, stacked, and
    pivoted into one row per table.
    """
    counts = []
    for name in TABLES:
        counts.append(warehouse.table(name).agg(F.count(F.lit(1)).alias("n"))
                      .select(F.lit(name).alias("table_name"), F.lit("loaded").alias("kind"), "n"))
        source = _SOURCE_OF[name]
        if source is not None:
            counts.append(sources[source].agg(F.count(F.lit(1)).alias("n"))
                          .select(F.lit(name).alias("table_name"), F.lit("source").alias("kind"),
                                  "n"))
    stacked = counts[0]
    for frame in counts[1:]:
        stacked = stacked.unionByName(frame)
    return stacked.groupBy("table_name").agg(
        F.max(F.when(F.col("kind") == "source", F.col("n"))).cast("bigint").alias("source_rows"),
        F.max(F.when(F.col("kind") == "loaded", F.col("n"))).cast("bigint").alias("loaded_rows"),
    )

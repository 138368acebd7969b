"""The order-line metric view and the analyses asked of it.

The view (``order_metrics.yaml``) joins the order-line fact to the customer,
calendar (ship, commit and receipt roles), part, supplier and order-header
dimensions, and declares 24 dimensions and 13 measures.  The functions below
are the standing questions of order analytics, each one ``query`` of the view.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame

from starmetrics.plans.metrics import BoundMetricView, Dimension, Measure, MetricView
from starmetrics.plans.rollups import Rollups

VIEW_FILE = Path(__file__).with_name("order_metrics.yaml")

# Measures every single-dimension slice reports.
CORE_MEASURES = (
    "Total Orders",
    "Total Line Items",
    "Total Quantity",
    "Total Net Amount",
    "Total Gross Revenue",
    "Average Order Value",
)

ALL_MEASURES = (
    "Total Orders",
    "Total Line Items",
    "Total Quantity",
    "Total Extended Amount",
    "Total Discount Amount",
    "Total Net Amount",
    "Total Gross Revenue",
    "Average Discount Rate",
    "Average Tax Rate",
    "Average Order Value",
    "Average Items Per Order",
    "Average Quantity Per Line",
    "Discount Percentage",
)

# The fact columns that measures aggregate.
MEASURE_INPUTS = (
    "quantity",
    "extended_amount",
    "discount_amount",
    "net_amount",
    "gross_revenue",
    "discount_rate",
    "tax_rate",
)

# Fields beyond the declared view: the business order key, the commit and
# receipt calendar roles, and a cheap distinct-order estimate.
EXTRA_DIMENSIONS = (
    Dimension("Order Key", "dim_order_header.order_key", ("order business key",)),
    Dimension("Commit Year", "commit_date.year", ("commitment year",)),
    Dimension("Receipt Year", "receipt_date.year", ("receiving year",)),
)
EXTRA_MEASURES = (
    Measure(
        "Approx Orders",
        "CAST(approx_count_distinct(order_header_id, 0.01) AS DOUBLE)",
        ("estimated orders",),
    ),
)


# Dimensions of stored aggregates, small ones first.  None has more than about 200 combinations of
# values, so that each of its bitmaps of order ids stands for hundreds of lines.
STORED_GRAINS = (
    ("Line Number",),
    ("Ship Weekday", "Ship Is Weekend"),
    ("Customer Region", "Ship Is Weekend"),
    ("Customer Region", "Customer Nation"),
    ("Supplier Region", "Supplier Nation"),
    ("Brand",),
    ("Customer Region", "Ship Year"),
    ("Market Segment", "Ship Year"),
    ("Container",),
    ("Commit Year", "Receipt Year"),
    ("Part Size",),
    ("Market Segment", "Order Status", "Order Priority"),
    ("Ship Year", "Ship Quarter", "Ship Month"),
    ("Part Type",),
    ("Brand", "Ship Year"),
    ("Ship Mode", "Ship Year", "Ship Quarter"),
)


def order_metric_view(extended: bool = True) -> MetricView:
    """The declared view, plus the extra fields when ``extended``."""
    view = MetricView.from_yaml(VIEW_FILE.read_text(), name="order_metrics")
    if extended:
        view = view.with_dimensions(*EXTRA_DIMENSIONS).with_measures(*EXTRA_MEASURES)
    return view


def bind_order_metrics(tables: dict[str, DataFrame], rollups: Rollups | None = None) -> BoundMetricView:
    """Bind the view to a star schema: the six warehouse tables by name, and their stored aggregates.

    Lines are stored in the order of their ship dates; there are nearly as many order headers as lines.
    """
    return order_metric_view().bind(tables, ordered_by="ship_date_id", large=["dim_order_header"], rollups=rollups)


def regional_revenue(view: BoundMetricView, year: int = 1997) -> DataFrame:
    """Net revenue, distinct orders and average order value by customer region, one ship year."""
    return view.query(
        dimensions=[("Customer Region", "customer_region"), ("Ship Year", "ship_year")],
        measures=[("Total Net Amount", "revenue"), ("Total Orders", "orders"),
                  ("Average Order Value", "aov")],
        where={"Ship Year": year},
        order_by=["revenue desc", "customer_region"],
    )


def slice_by(view: BoundMetricView, dimension: str) -> DataFrame:
    """The six core measures by one dimension, across every fact row."""
    dims = [dimension]
    if view.view.dimension(dimension).name == "Order Header ID":
        dims.append("Order Key")
    return view.query(dimensions=dims, measures=CORE_MEASURES)


def view_rows(view: BoundMetricView) -> DataFrame:
    """One wide row per fact row: the 24 declared dimensions plus measure inputs."""
    declared = [d.name for d in order_metric_view(extended=False).dimensions]
    return view.rows(dimensions=declared, columns=MEASURE_INPUTS)


def grand_totals(view: BoundMetricView) -> DataFrame:
    """All thirteen measures over every fact row: exactly one row."""
    return view.query(measures=ALL_MEASURES)


def five_dimension_query(view: BoundMetricView) -> DataFrame:
    """All thirteen measures by customer region, ship year, brand, supplier region, status."""
    return view.query(
        dimensions=["Customer Region", "Ship Year", "Brand", "Supplier Region", "Order Status"],
        measures=ALL_MEASURES,
    )


def derived_measures(view: BoundMetricView) -> DataFrame:
    """Average order value and discount percentage by segment, without their bases."""
    return view.query(dimensions=["Market Segment"],
                      measures=["Average Order Value", "Discount Percentage"])


def filtered_query(view: BoundMetricView, year: int = 1997, segment: str = "RETAIL") -> DataFrame:
    """Measures by ship month for one segment's weekend shipments in one year."""
    return view.query(
        dimensions=["Ship Month"],
        measures=["Total Net Amount", "Total Orders", "Total Line Items"],
        where={"Ship Year": year, "Ship Is Weekend": True, "Market Segment": segment},
        order_by=["ship_month"],
    )


def synonym_query(view: BoundMetricView) -> DataFrame:
    """The segment-by-year order value question, phrased with synonyms."""
    return view.query(dimensions=["segment", "Shipping Year"],
                      measures=["AOV", " net revenue ", "order count"])


def display_name_query(view: BoundMetricView) -> DataFrame:
    """Net amount and orders by customer nation and region, labelled by display name."""
    return view.query(
        dimensions=["Customer Nation", "Customer Region"],
        measures=["Total Net Amount", "Total Orders"],
        display_names=True,
        order_by=["region", "nation"],
    )


NUMBER_MEASURES = ("Total Orders", "Total Line Items", "Total Quantity", "Average Order Value",
                   "Average Quantity Per Line")
CURRENCY_MEASURES = ("Total Extended Amount", "Total Discount Amount", "Total Net Amount",
                     "Total Gross Revenue", "Average Items Per Order")
PERCENTAGE_MEASURES = ("Average Discount Rate", "Average Tax Rate", "Discount Percentage")


def formatted_totals(view: BoundMetricView, measures) -> DataFrame:
    """Grand totals of ``measures`` rendered in their declared formats."""
    return view.query(measures=measures, formatted=True)


def formatted_region_report(view: BoundMetricView) -> DataFrame:
    """All thirteen measures by customer region, display-labelled and formatted.

    Rows are sorted on the unformatted net amount before rendering.
    """
    return view.query(
        dimensions=["Customer Region"],
        measures=ALL_MEASURES,
        display_names=True,
        order_by=["total_net_amount desc", "region"],
        formatted=True,
    )


def approx_orders_by_region_year(view: BoundMetricView) -> DataFrame:
    """Estimated distinct orders (HyperLogLog, 1% error) and exact net amount."""
    return view.query(
        dimensions=["Customer Region", "Ship Year"],
        measures=[("Approx Orders", "approx_orders"), "Total Net Amount"],
    )


def commit_receipt_years(view: BoundMetricView) -> DataFrame:
    """Lines and net amount by commit year and receipt year (two calendar roles)."""
    return view.query(dimensions=["Commit Year", "Receipt Year"],
                      measures=["Total Line Items", "Total Net Amount"])


def nation_pair_trade(view: BoundMetricView) -> DataFrame:
    """Net amount, lines and distinct orders for each customer-supplier nation pair."""
    return view.query(dimensions=["Customer Nation", "Supplier Nation"],
                      measures=["Total Net Amount", "Total Line Items", "Total Orders"])


def segment_priority_matrix(view: BoundMetricView) -> DataFrame:
    """Distinct orders, net amount and order value by segment and order priority."""
    return view.query(dimensions=["Market Segment", "Order Priority"],
                      measures=["Total Orders", "Total Net Amount", "Average Order Value"])


def brand_year_trend(view: BoundMetricView) -> DataFrame:
    """Units and net amount by brand and ship year."""
    return view.query(dimensions=["Brand", "Ship Year"],
                      measures=["Total Quantity", "Total Net Amount"])


def clerk_year_activity(view: BoundMetricView) -> DataFrame:
    """Distinct orders and net amount by clerk and ship year."""
    return view.query(dimensions=["Clerk Name", "Ship Year"],
                      measures=["Total Orders", "Total Net Amount"])


def ship_mode_quarter_mix(view: BoundMetricView) -> DataFrame:
    """Lines and units by ship mode, ship year and ship quarter."""
    return view.query(dimensions=["Ship Mode", "Ship Year", "Ship Quarter"],
                      measures=["Total Line Items", "Total Quantity"])


def ship_year_month_trend(view: BoundMetricView) -> DataFrame:
    """Monthly trend of orders, lines, units and amounts by ship year and month."""
    return view.query(
        dimensions=["Ship Year", "Ship Month"],
        measures=["Total Orders", "Total Line Items", "Total Quantity", "Total Net Amount",
                  "Total Gross Revenue", "Average Order Value"],
    )


def weekend_share_by_region(view: BoundMetricView) -> DataFrame:
    """Weekend against weekday shipments per customer region."""
    return view.query(dimensions=["Customer Region", "Ship Is Weekend"],
                      measures=["Total Line Items", "Total Net Amount", "Total Orders"])


def any_grain_example(view: BoundMetricView) -> DataFrame:
    """A mixed request: gross revenue, units per line and orders of finished orders
    by supplier region and ship quarter, largest revenue first, top ten."""
    return view.query(
        dimensions=["Supplier Region", "Ship Quarter"],
        measures=["Total Gross Revenue", "Average Quantity Per Line", "Total Orders"],
        where="`Order Status` = 'F'",
        order_by=["total_gross_revenue desc", "supplier_region", "ship_quarter"],
        limit=10,
    )

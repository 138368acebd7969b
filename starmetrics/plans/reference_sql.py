"""DuckDB reference SQL for the registered queries, kept in ``plans/sql``.

Each query's SQL is written directly over the raw tables (registered as views
under their own names) on the shared star CTEs of ``star.sql``, independently
of the metric view engine, so the two can be compared.  The 24 single-dimension
slices share ``slice_by_dimension.sql``; the format queries render with DuckDB
string functions.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Star-row column of each single-dimension slice; the order-header slice also
# reports the business order key.
SLICE_COLUMNS = {
    "by_order_header_id": "order_header_id, order_key",
    "by_line_number": "line_number",
    "by_ship_mode": "ship_mode",
    "by_customer_name": "customer_name",
    "by_market_segment": "market_segment",
    "by_customer_nation": "customer_nation",
    "by_customer_region": "customer_region",
    "by_ship_year": "ship_year",
    "by_ship_quarter": "ship_quarter",
    "by_ship_month": "ship_month",
    "by_ship_date": "ship_date",
    "by_ship_weekday": "ship_weekday",
    "by_ship_is_weekend": "ship_is_weekend",
    "by_part_name": "part_name",
    "by_brand": "brand",
    "by_part_type": "part_type",
    "by_part_size": "part_size",
    "by_container": "container",
    "by_supplier_name": "supplier_name",
    "by_supplier_nation": "supplier_nation",
    "by_supplier_region": "supplier_region",
    "by_order_status": "order_status",
    "by_order_priority": "order_priority",
    "by_clerk_name": "clerk_name",
}

# Display format of each order measure: (type, decimal places rule, places).
MEASURE_FORMATS = {
    "total_orders": ("number", "max", 2),
    "total_line_items": ("number", "all", 0),
    "total_quantity": ("number", "all", 0),
    "total_extended_amount": ("currency", "exact", 2),
    "total_discount_amount": ("currency", "max", 2),
    "total_net_amount": ("currency", "max", 2),
    "total_gross_revenue": ("currency", "max", 2),
    "average_discount_rate": ("percentage", "max", 2),
    "average_tax_rate": ("percentage", "max", 2),
    "average_order_value": ("number", "max", 2),
    "average_items_per_order": ("currency", "max", 2),
    "average_quantity_per_line": ("number", "max", 2),
    "discount_percentage": ("scaled_percentage", "max", 2),
}

FORMAT_GROUPS = {
    "format_number_measures": ("total_orders", "total_line_items", "total_quantity",
                               "average_order_value", "average_quantity_per_line"),
    "format_currency_measures": ("total_extended_amount", "total_discount_amount",
                                 "total_net_amount", "total_gross_revenue",
                                 "average_items_per_order"),
    "format_percentage_measures": ("average_discount_rate", "average_tax_rate",
                                   "discount_percentage"),
}


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def format_sql(column: str, kind: str, rule: str, places: int) -> str:
    """DuckDB expression rendering ``column`` like the measure formats."""
    x = f"({column})"
    if kind == "percentage":
        x = f"({column} * 100)"
    if rule == "all":
        body = f"format('{{:,}}', abs({x}))"
        negative = f"{x} < 0"
    else:
        rounded = f"round(CAST(abs({x}) AS DOUBLE), {places})"
        body = f"format('{{:,.{places}f}}', {rounded})"
        if rule == "max":
            body = f"regexp_replace({body}, '\\.?0+$', '')"
        negative = f"round(CAST({x} AS DOUBLE), {places}) < 0"
    symbol = "$" if kind == "currency" else ""
    suffix = "%" if kind in ("percentage", "scaled_percentage") else ""
    return (f"CASE WHEN {column} IS NULL THEN NULL ELSE "
            f"(CASE WHEN {negative} THEN '-' ELSE '' END) || '{symbol}' || {body} || '{suffix}' END")


@cache
def reference_sql() -> dict[str, str]:
    star = _strip_comments(_read("star"))
    measures = _strip_comments(_read("all_measures"))
    out: dict[str, str] = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        name = path.stem
        if name in ("star", "slice_by_dimension", "all_measures"):
            continue
        body = _strip_comments(path.read_text()).replace("{all_measures}", measures)
        out[name] = f"{star}\n{body}"
    template = _strip_comments(_read("slice_by_dimension"))
    for name, columns in SLICE_COLUMNS.items():
        out[name] = f"{star}\n{template.replace('{columns}', columns)}"
    totals = f"(SELECT {measures} FROM star_rows)"
    for name, columns in FORMAT_GROUPS.items():
        rendered = ",\n  ".join(f"{format_sql(c, *MEASURE_FORMATS[c])} AS {c}" for c in columns)
        out[name] = f"{star}\nSELECT {rendered}\nFROM {totals}"
    rendered = ",\n  ".join(f"{format_sql(c, *MEASURE_FORMATS[c])} AS {c}"
                            for c in MEASURE_FORMATS)
    out["formatted_region_report"] = (
        f"{star}\nSELECT region, {rendered}\nFROM (SELECT customer_region AS region, {measures} "
        "FROM star_rows GROUP BY customer_region)\n"
        "ORDER BY total_net_amount DESC NULLS LAST, region ASC NULLS FIRST"
    )
    return out

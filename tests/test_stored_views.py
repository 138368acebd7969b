"""Metric view definitions stored by name, and the contents of their dimensions."""

from pyspark.sql import functions as F

from starmetrics import jobs
from starmetrics.plans import business_reports
from starmetrics.plans.warehouse import build_warehouse
from starmetrics.sources.tables import SourceTables
from tests.builders import small_sources, write_sources
from tests.conftest import data_root


def test_catalog_lists_the_replaced_view(spark):
    folder = f"{data_root()}/odd"
    listed = {r.dimension_name: r for r in jobs.metric_view_catalog(spark, folder).collect()}
    assert len(listed) == 26 and listed["Commit Year"].synonyms == []
    assert listed["Customer Nation"].display_name == "Nation" and listed["Brand"].display_name == "Brand"
    rows = jobs.metric_view_rows(spark, folder)
    for name in set(listed) - {"Commit Year", "Receipt Year"}:
        column = F.col(name.lower().replace(" ", "_"))
        expected = rows.agg(F.count_distinct(column), F.count_if(column.isNull())).first()
        assert (listed[name].distinct_values, listed[name].null_rows) == tuple(expected), name


def test_reports_on_a_warehouse_without_lines(spark, tmp_root):
    tables = SourceTables(spark, write_sources(spark, small_sources()))
    built = build_warehouse(spark, tables, "wh_no_lines", f"{tmp_root}/wh_no_lines")
    built._frames["fact_order_line"] = built.table("fact_order_line").limit(0)
    assert [tuple(r) for r in business_reports.sales_subtotals(built).collect()] == [
        ("total", None, None, None, 0, 0, None, None)]
    assert {tuple(r)[1:] for r in business_reports.goods_in_transit(built).collect()} == {(0, 0, 0)}
    assert business_reports.brand_affinity(built).collect() == []
    assert business_reports.supplier_delivery_performance(built).collect() == []

"""Reports on small made-up deliveries, against rows worked out by hand."""

from decimal import Decimal as D

import pytest

from starmetrics.plans import load_quality, star_reports
from starmetrics.plans.warehouse import build_warehouse
from starmetrics.sources.tables import SourceTables
from tests.builders import line, small_sources, write_sources


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def sources(spark):
    return SourceTables(spark, write_sources(spark, small_sources()))


@pytest.fixture(scope="module")
def warehouse(spark, sources, tmp_root):
    return build_warehouse(spark, sources, "wh_report_rows", f"{tmp_root}/wh_report_rows")


@pytest.fixture(scope="module")
def tied(spark, tmp_root):
    """Customer 900 has one line of 20.00; customer 7 has two rows, so their line of 10.00 counts twice."""
    tables = small_sources()
    tables["part"].append({**tables["part"][0], "p_partkey": 2, "p_name": "nut"})
    tables["lineitem"] = [line(100, 1, qty="2", price="20.00"), line(200, 1, partkey=2, price="10.00")]
    return build_warehouse(spark, SourceTables(spark, write_sources(spark, tables)), "wh_tied", f"{tmp_root}/wh_tied")


def test_quarterly_sales(warehouse, tied):
    assert rows(star_reports.quarterly_sales(warehouse)) == [
        (1997, 1, "NORTH", "ALPHA", D("38.00"), 3, 1), (1997, 1, "SOUTH", "BETA", D("19.00"), 2, 1)]
    assert rows(star_reports.quarterly_sales(tied)) == [
        (1997, 1, "NORTH", "ALPHA", D("19.00"), 2, 1), (1997, 1, "SOUTH", "BETA", D("19.00"), 2, 1)]
    assert rows(star_reports.quarterly_sales(warehouse, year=1998)) == []


def test_top_customers(warehouse, tied):
    assert rows(star_reports.top_customers_by_net(warehouse)) == [(900, "Cara", D("38.00"), 1), (7, "Dev", D("19.00"), 1)]
    assert rows(star_reports.top_customers_by_net(tied)) == [(7, "Dev", D("19.00"), 1), (900, "Cara", D("19.00"), 1)]
    assert rows(star_reports.top_customers_by_net(tied, k=1)) == [(7, "Dev", D("19.00"), 1)]


def test_top_parts(warehouse, tied):
    assert rows(star_reports.top_parts_by_quantity(warehouse)) == [(1, "bolt", "B1", 5, D("57.00"))]
    assert rows(star_reports.top_parts_by_quantity(tied)) == [
        (1, "bolt", "B1", 2, D("19.00")), (2, "nut", "B1", 2, D("19.00"))]


def test_calendar_coverage_counts_dates_outside_the_calendar(warehouse, sources):
    coverage = lambda lines: dict(rows(load_quality.calendar_coverage(warehouse.table("dim_date"), sources["orders"], lines)))
    assert coverage(sources["lineitem"]) == {"o_orderdate": 0, "l_shipdate": 0, "l_commitdate": 1, "l_receiptdate": 1}
    assert coverage(sources["lineitem"].limit(0)) == {
        "o_orderdate": 0, "l_shipdate": 0, "l_commitdate": 0, "l_receiptdate": 0}


def test_late_arrivals_by_ship_year(sources):
    assert sorted(rows(load_quality.late_arrival_profile(sources["lineitem"])), key=str) == [
        (1997, 9, 1, 29), (1998, 1, 0, -667), (None, 1, 0, None)]

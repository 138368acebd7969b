"""Metric view semantics on a tiny made-up star, name resolution and plan shape."""

from decimal import Decimal

import pytest

from starmetrics import jobs
from starmetrics.plans import order_metrics
from starmetrics.plans.metrics import Dimension, Measure, MetricView, MetricViewError
from starmetrics.plans.warehouse import build_warehouse
from starmetrics.sources.tables import SourceTables
from tests.builders import geography, line, write_sources
from tests.conftest import data_root

D = Decimal


@pytest.fixture(scope="module")
def view(spark, tmp_root):
    tables = geography()
    tables["customer"] = [{"c_custkey": 1, "c_name": "A", "c_address": "a", "c_nationkey": 0,
                           "c_phone": "1", "c_acctbal": D("1.00"), "c_mktsegment": "RETAIL",
                           "c_comment": "c"}]
    tables["supplier"] = [{"s_suppkey": 1, "s_name": "S", "s_address": "a", "s_nationkey": 1,
                           "s_phone": "1", "s_acctbal": D("1.00"), "s_comment": "c"}]
    tables["part"] = [{"p_partkey": 1, "p_name": "p", "p_mfgr": "M", "p_brand": "B",
                       "p_type": "T", "p_size": 1, "p_container": "BOX",
                       "p_retailprice": D("1.00"), "p_comment": "c"}]
    tables["orders"] = [
        {"o_orderkey": k, "o_custkey": 1, "o_orderstatus": "F", "o_totalprice": D("1.00"),
         "o_orderdate": None, "o_orderpriority": "P1", "o_clerk": "C", "o_shippriority": 0,
         "o_comment": "c"} for k in (100, 200)]
    tables["lineitem"] = [
        line(100, 1, qty="2", price="10.10", discount="0.05", tax="0.08", ship="1997-03-03"),
        line(100, 2, qty="3", price="100.00", discount="0.10", tax="0.08", ship="1998-03-03"),
        line(200, 1, qty="1", price="0.00", discount="0.00", tax="0.00", ship="1997-03-03"),
        line(200, 2, qty="4", price="50.00", discount=None, tax="0.02", ship="1997-03-03"),
    ]
    folder = write_sources(spark, tables)
    wh = build_warehouse(spark, SourceTables(spark, folder), "wh_view", f"{tmp_root}/wh_view")
    return order_metrics.bind_order_metrics(wh.tables())


MEASURES = ["Total Orders", "Total Line Items", "Total Quantity", "Total Net Amount",
            "Average Discount Rate", "Average Order Value", "Discount Percentage"]


def test_measures_are_computed_at_the_query_grain(view):
    total = view.query(measures=MEASURES).first()
    assert tuple(total)[:4] == (2, 4, 10, D("99.60"))
    assert total.average_discount_rate == pytest.approx(0.05)
    assert total.average_order_value == pytest.approx(49.8)
    assert total.discount_percentage == pytest.approx(6.564647, abs=1e-6)
    by_year = {r.ship_year: r for r in view.query(["Ship Year"], MEASURES).collect()}
    assert tuple(by_year[1997])[1:5] == (2, 3, 7, D("9.60"))
    assert by_year[1997].average_discount_rate == pytest.approx(0.025)
    assert by_year[1997].discount_percentage == pytest.approx(0.848586, abs=1e-6)
    assert tuple(by_year[1998])[1:5] == (1, 1, 3, D("90.00"))
    assert by_year[1998].discount_percentage == pytest.approx(10.0)


def test_empty_filter_gives_one_row_of_nulls(view):
    row = view.query(measures=MEASURES, where={"Ship Year": 2050}).first()
    assert tuple(row) == (0, 0, None, None, None, None, None)


def test_synonyms_and_display_names_resolve(view):
    canonical = view.query(["Market Segment", "Ship Year"],
                           ["Average Order Value", "Total Net Amount", "Total Orders"])
    phrased = view.query(["segment", "Shipping Year"], ["AOV", " net revenue ", "order count"])
    assert phrased.columns == canonical.columns
    assert sorted(phrased.collect()) == sorted(canonical.collect())
    labelled = view.query(["Customer Nation", "Customer Region"], ["Total Orders"],
                          display_names=True)
    assert labelled.columns == ["nation", "region", "total_orders"]


def test_unknown_ambiguous_and_cyclic_fields_fail_with_their_names(view):
    with pytest.raises(MetricViewError, match="no such thing"):
        view.query(["no such thing"], ["Total Orders"])
    with pytest.raises(MetricViewError, match="cyclic measure"):
        MetricView("v", "t", measures=(Measure("A", "MEASURE(`B`) + 1"),
                                       Measure("B", "MEASURE(`A`) + 1", ("bad",))))
    twins = MetricView("v", "t", dimensions=(Dimension("X", "x", ("same",)),
                                             Dimension("Y", "y", ("same",))))
    with pytest.raises(MetricViewError, match="same"):
        twins.dimension("same")


def test_yaml_definition_loads_its_fields():
    view = order_metrics.order_metric_view(extended=False)
    assert len(view.dimensions) == 24 and len(view.measures) == 13 and len(view.joins) == 7
    assert view.joins[0].on == "source.customer_id = dim_customer.customer_id"
    assert view.measure("aov").name == "Average Order Value"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_needed_tables_are_joined_and_no_python_runs(view):
    fact_only = _plan(view.query(["Ship Mode"], ["Total Net Amount"]))
    assert "Join" not in fact_only
    flagship = _plan(order_metrics.regional_revenue(view))
    assert flagship.count("Join") == 2
    for plan in (fact_only, flagship, _plan(order_metrics.five_dimension_query(view))):
        assert "EvalPython" not in plan


def test_commit_and_receipt_roles_read_their_own_dates(view):
    rows = view.query(["Commit Year", "Receipt Year", "Ship Year"], ["Total Line Items"]).collect()
    assert {(r.commit_year, r.receipt_year, r.ship_year) for r in rows} == {(1997, 1997, 1997),
                                                                            (1997, 1997, 1998)}


def test_output_columns_carry_field_metadata(view):
    df = view.query(["Customer Nation"], ["Total Net Amount"], display_names=True)
    nation, net = df.schema.fields
    assert nation.metadata["display_name"] == "Nation"
    assert "country" in nation.metadata["synonyms"]
    assert net.metadata["format"]["type"] == "currency"
    listed = order_metrics.order_metric_view(extended=False).fields()
    assert [f["kind"] for f in listed].count("measure") == 13


def test_yaml_round_trip_is_exact():
    view = order_metrics.order_metric_view()
    again = MetricView.from_yaml(view.to_yaml())
    assert again == view


def test_facts_without_a_part_row_fall_under_a_null_brand(spark, view):
    tables = dict(view.tables)
    tables["dim_part"] = tables["dim_part"].filter("false")
    orphaned = order_metrics.bind_order_metrics(tables)
    rows = orphaned.query(["Brand"], ["Total Line Items"]).collect()
    assert [tuple(r) for r in rows] == [(None, 4)]


def test_filters_on_names_of_source_columns_and_joins_through_other_joins(spark):
    from starmetrics.plans.metrics import MetricView

    view = MetricView.from_yaml("""
version: 1.1
source: sales
joins:
  - {name: shop, source: shops, on: source.shop_id = shop.shop_id}
  - {name: town, source: towns, on: shop.town_id = town.town_id}
dimensions:
  - {name: Country, expr: source.country}
  - {name: Town, expr: town.town}
measures:
  - {name: Total, expr: SUM(source.amount)}
""")
    tables = {
        "sales": spark.createDataFrame([(1, "fr", 5), (2, "fr", 7), (2, "de", 9)], "shop_id int, country string, amount int"),
        "shops": spark.createDataFrame([(1, 10), (2, 20)], "shop_id int, town_id int"),
        "towns": spark.createDataFrame([(10, "Lyon"), (20, "Metz")], "town_id int, town string"),
    }
    bound = view.bind(tables)
    for where in ("`Country` = 'fr'", {"Country": "fr"}):
        assert sorted(tuple(r) for r in bound.query(["Town"], ["Total"], where=where).collect()) == [("Lyon", 5), ("Metz", 7)]
    assert [tuple(r) for r in bound.query([], ["Total"], where={"Town": "Metz"}).collect()] == [(16,)]


def test_a_filter_on_ship_dates_reads_only_their_range_of_lines(spark):
    view = order_metrics.bind_order_metrics(jobs.warehouse_for(spark, f"{data_root()}/sf0.001").tables())
    measures = ["Total Line Items", "Total Net Amount"]
    everything = {r.ship_year: (r.total_line_items, r.total_net_amount) for r in view.query(["Ship Year"], measures).collect()}
    for where in ({"Ship Year": 1995}, "`Ship Year` = 1995"):
        query = view.query(measures=measures, where=where)
        # Day numbers from the first day of 1992.
        assert "GreaterThanOrEqual(ship_date_id,1097), LessThanOrEqual(ship_date_id,1461)" in _plan(query)
        assert tuple(query.first()) == everything[1995]
    assert view.query(measures=measures, where={"Ship Year": 1812}).first()[0] == 0
    for where in ("`Ship Year` IS NULL OR `Ship Year` = 1995", "`Ship Year` = 1995 OR `Line Number` = 1"):
        assert "ThanOrEqual(ship_date_id" not in _plan(view.query(measures=measures, where=where))
    fact = view.tables["fact_order_line"]
    days = [r.ship_date_id for r in spark.read.parquet(fact.inputFiles()[0]).collect()]
    assert days == sorted(days)


def test_lines_are_aggregated_before_a_join_with_order_headers(view):
    plan = _plan(view.query(["Order Status"], ["Total Net Amount"]))
    scan, join = plan.index("fact_order_line"), plan.index("Join")
    assert "HashAggregate" in plan[join:scan]
    assert "HashAggregate" not in _plan(view.query(["Ship Year"], ["Total Net Amount"])).split("Join")[1].split("fact_order_line")[0]

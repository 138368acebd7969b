"""Eager aggregation gives exactly the rows of the plain plan."""

import pytest

from starmetrics import jobs
from starmetrics.plans import order_metrics
from starmetrics.plans.metrics import MetricView
from tests.conftest import data_root


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def view(spark, request):
    return jobs._view(spark, f"{data_root()}/{request.param}")


def test_every_dimension_with_all_measures(view):
    declared = [d.name for d in order_metrics.order_metric_view(extended=False).dimensions]
    for dimension in declared:
        plain = view.query([dimension], order_metrics.ALL_MEASURES)
        eager = view.query([dimension], order_metrics.ALL_MEASURES, pre_aggregate=True)
        assert eager.dtypes == plain.dtypes, dimension
        assert rows(eager) == rows(plain), dimension


@pytest.mark.parametrize("request_args", [
    dict(measures=order_metrics.ALL_MEASURES),
    dict(dimensions=["Customer Region", "Ship Year", "Brand", "Supplier Region", "Order Status"],
         measures=order_metrics.ALL_MEASURES),
    dict(dimensions=["Ship Month"], measures=["Total Net Amount", "Total Orders"],
         where={"Ship Year": 1997, "Ship Is Weekend": True, "Market Segment": "RETAIL"}),
    dict(dimensions=["Ship Mode"], measures=["Total Line Items"], where="`Line Number` > 3"),
])
def test_filtered_and_multi_dimension_queries(view, request_args):
    assert rows(view.query(**request_args, pre_aggregate=True)) == rows(view.query(**request_args))


def test_the_fact_is_aggregated_below_the_join(spark, view):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = view.query(["Customer Region"], ["Total Net Amount", "Total Orders"],
                        pre_aggregate=True)
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    below_join = plan.split("SortMergeJoin", 1)[1]
    assert "HashAggregate(keys=[customer_id" in below_join


def test_measures_it_cannot_split_fall_back_to_the_plain_plan(view):
    plain = view.query(["Customer Region"], [("Approx Orders", "approx_orders")])
    eager = view.query(["Customer Region"], [("Approx Orders", "approx_orders")],
                       pre_aggregate=True)
    assert rows(eager) == rows(plain)


@pytest.mark.parametrize("dimensions, expected", [
    (["Status"], [("F", 2, 11), ("O", 1, 4), (None, 1, 8)]),
    (["Status", "Mode"], [("F", "AIR", 2, 9), ("F", "SHIP", 1, 2), ("O", "AIR", 1, 4), (None, "SHIP", 1, 8)]),
])
def test_lines_are_shuffled_once_before_a_join_with_a_large_table(spark, dimensions, expected):
    lines = spark.createDataFrame([(1, "AIR", 1), (1, "SHIP", 2), (2, "AIR", 4), (3, "AIR", 8), (9, "SHIP", 8)],
                                  "order_id int, mode string, units int")
    orders = spark.createDataFrame([(1, "F"), (2, "O"), (3, "F")], "order_id int, status string")
    view = MetricView.from_dict({
        "source": "lines", "joins": [{"name": "orders", "on": "source.order_id = orders.order_id"}],
        "dimensions": [{"name": "Status", "expr": "orders.status"}, {"name": "Mode", "expr": "mode"}],
        "measures": [{"name": "Orders", "expr": "COUNT(DISTINCT order_id)"}, {"name": "Units", "expr": "SUM(units)"}],
    }).bind({"lines": lines, "orders": orders}, large=["orders"])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = view.query(dimensions, ["Orders", "Units"])
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert rows(df) == sorted(expected, key=repr)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 3  # lines, orders, and the sums by dimension

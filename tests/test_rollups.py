"""Stored aggregates answer metric queries without reading single lines."""

import pytest
from pyspark.sql import functions as F

from starmetrics import jobs
from starmetrics.plans import order_metrics
from starmetrics.plans.metrics import Dimension, Measure, MetricView
from starmetrics.plans.rollups import Rollups
from starmetrics.plans.warehouse import attach_warehouse, build_warehouse
from starmetrics.sources.catalog import TableStore
from starmetrics.sources.tables import SourceTables
from tests.builders import line, small_sources, write_sources
from tests.conftest import data_root


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def reads_lines(df) -> bool:
    return any("/fact_order_line" in file for file in df.inputFiles())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def warehouse(spark, request):
    return jobs.warehouse_for(spark, f"{data_root()}/{request.param}")


def views(warehouse):
    grains = order_metrics.STORED_GRAINS
    return (order_metrics.bind_order_metrics(warehouse.tables(), warehouse.rollups(grains)),
            order_metrics.bind_order_metrics(warehouse.tables()))


def test_every_stored_grain_equals_the_lines(warehouse):
    stored, plain = views(warehouse)
    for grain in [(), *order_metrics.STORED_GRAINS]:
        quick, slow = (view.query(grain, order_metrics.ALL_MEASURES) for view in (stored, plain))
        assert not reads_lines(quick) and reads_lines(slow), grain
        assert quick.dtypes == slow.dtypes, grain
        assert rows(quick) == rows(slow), grain


def test_filters_and_other_requests(warehouse):
    stored, plain = views(warehouse)
    for asked, lines in [
        (dict(dimensions=["Customer Region"], measures=["Total Orders", "Total Net Amount"], where={"Ship Year": 1997}), False),
        (dict(dimensions=["Ship Year"], measures=["aov"], where="`Ship Month` > 6 AND `Ship Quarter` < 4"), False),
        (dict(measures=["Total Orders"], where={"Brand": None}), False),
        (dict(dimensions=["Brand", "Container"], measures=["Total Orders"]), True),
        (dict(dimensions=["Brand"], measures=["Approx Orders"]), True),
        (dict(dimensions=["Brand"]), True),
    ]:
        quick = stored.query(**asked)
        assert reads_lines(quick) == lines, asked
        assert rows(quick) == rows(plain.query(**asked)), asked


def test_appended_lines_and_later_sessions(spark, tmp_root):
    tables = SourceTables(spark, write_sources(spark, small_sources()))
    built = build_warehouse(spark, tables, "wh_rollups", f"{tmp_root}/wh_rollups")
    grains = (("Ship Mode",),)

    def lines(warehouse):
        view = order_metrics.bind_order_metrics(warehouse.tables(), warehouse.rollups(grains))
        answer = view.query(["Ship Mode"], ["Total Line Items", "Total Orders"])
        assert not reads_lines(answer)
        return rows(answer), answer.inputFiles()

    before, _ = lines(built)
    more = write_sources(spark, {"lineitem": [line(200, 9, mode="SHIP")]})
    built.append_lines(SourceTables(spark, more)["lineitem"], "second delivery")
    after, files = lines(built)
    # Customer 7 has two rows, so the line of order 200 gives two facts.
    assert after == sorted([*before, ("SHIP", 2, 1)], key=repr)
    again, same_files = lines(attach_warehouse(spark.newSession(), "wh_rollups", f"{tmp_root}/wh_rollups"))
    assert again == after and sorted(same_files) == sorted(files)


def test_ids_in_many_buckets_nulls_and_no_rows(spark, tmp_root):
    visits = spark.range(200_000).select(
        F.when(F.col("id") % 7 > 0, F.col("id") % 70_001).alias("visitor"),
        F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("page"), F.col("id").alias("seconds"))
    view = MetricView("visits", "visits", dimensions=(Dimension("Page", "page"),), measures=(
        Measure("Visitors", "COUNT(DISTINCT visitor)"), Measure("Time", "SUM(seconds)"), Measure("Visits", "COUNT(1)")))
    for name, table in (("all", visits), ("none", visits.limit(0))):
        stored = Rollups(TableStore(spark, "visits", f"{tmp_root}/visits_{name}"), [name], [("Page",)])
        for dimensions in (["Page"], []):
            asked = dimensions, ["Visitors", "Time", "Visits"]
            assert rows(view.bind({"visits": table}, rollups=stored).query(*asked)) == rows(
                view.bind({"visits": table}).query(*asked))

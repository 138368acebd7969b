"""Warehouse build on a small made-up delivery: lookups, repeats, audits, reruns."""

import re

import pytest
from pyspark.sql import functions as F

from starmetrics.operators.audits import (
    business_key_repeats,
    foreign_key_violations,
    primary_key_summary,
)
from starmetrics.plans import load_quality
from starmetrics.plans.warehouse import TABLES, build_warehouse, load_report
from starmetrics.sources.catalog import TableStore
from starmetrics.sources.schemas import FOREIGN_KEYS
from starmetrics.sources.tables import SourceTables
from tests.builders import small_sources, write_sources


@pytest.fixture(scope="module")
def sources(spark):
    return SourceTables(spark, write_sources(spark, small_sources()))


@pytest.fixture(scope="module")
def warehouse(spark, sources, tmp_root):
    return build_warehouse(spark, sources, "wh_small", f"{tmp_root}/wh_small")


def snapshot(warehouse):
    return {t: sorted(tuple(r) for r in warehouse.table(t).collect()) for t in TABLES}


def test_dimensions_keep_distinct_rows_and_drop_unplaced(warehouse):
    customers = warehouse.table("dim_customer").orderBy("customer_id").collect()
    assert [(r.customer_id, r.customer_key, r.phone) for r in customers] == [
        (1, 7, "11-1"), (2, 7, "11-2"), (3, 900, "10-1")]
    assert warehouse.table("dim_supplier").count() == 1
    assert warehouse.table("dim_order_header").count() == 3
    assert warehouse.table("dim_date").count() == 2557


def test_fact_loads_repeats_and_multiplies_second_versions(warehouse):
    fact = warehouse.table("fact_order_line")
    assert fact.count() == 5
    per_order = {r.order_header_id: r.n for r in
                 fact.groupBy("order_header_id").agg(F.count("*").alias("n")).collect()}
    assert sorted(per_order.values()) == [2, 3]


def test_reconciliation_accounts_for_every_record(spark, warehouse, sources):
    wh = warehouse
    outcomes = load_quality.line_outcomes(sources["lineitem"], wh.table("dim_order_header"),
                                         wh.table("dim_part"), wh.table("dim_supplier"),
                                         wh.table("dim_customer"), wh.table("dim_date"))
    got = {r.outcome: r.line_records for r in
           load_quality.reconciliation(outcomes, wh.table("fact_order_line")).collect()}
    assert got == {"unknown_order": 1, "unknown_part": 1, "unknown_supplier": 1,
                   "unknown_customer": 1, "ship_date_outside_calendar": 1,
                   "commit_date_outside_calendar": 1, "receipt_date_outside_calendar": 1,
                   "loaded": 4, "fact_rows": 5}
    quarantined = load_quality.quarantine(outcomes)
    assert quarantined.count() == 7


def test_load_report_puts_source_and_loaded_counts_side_by_side(warehouse, sources):
    got = {r.table_name: (r.source_rows, r.loaded_rows)
           for r in load_report(warehouse, sources).collect()}
    assert got == {"dim_date": (None, 2557), "dim_customer": (5, 3), "dim_part": (1, 1),
                   "dim_supplier": (2, 1), "dim_order_header": (3, 3),
                   "fact_order_line": (11, 5)}


def test_key_audits(warehouse):
    fact = primary_key_summary("fact_order_line", warehouse.table("fact_order_line"),
                               ["order_header_id", "line_number"]).first()
    assert (fact.null_keys, fact.repeated_values, fact.surplus_rows) == (0, 2, 3)
    repeats = business_key_repeats("dim_customer", warehouse.table("dim_customer"),
                                   "customer_key").collect()
    assert [(r.business_key, r.row_count) for r in repeats] == [(7, 2)]


def test_foreign_key_audit_reports_orphans_of_an_altered_table(spark, warehouse):
    def audit(parts):
        constraints = {n: (c, parts if p == "dim_part" else warehouse.table(p), k)
                       for n, (c, p, k) in FOREIGN_KEYS.items()}
        return {r.constraint_name: r.orphan_rows for r in
                foreign_key_violations(warehouse.table("fact_order_line"), constraints).collect()}

    clean = audit(warehouse.table("dim_part"))
    assert set(clean) == set(FOREIGN_KEYS) and all(v == 0 for v in clean.values())
    altered = audit(warehouse.table("dim_part").filter(F.lit(False)))
    assert altered["fk_part"] == 5 and altered["fk_customer"] == 0


def test_rebuild_and_restart_give_the_same_tables(spark, sources, warehouse, tmp_root,
                                                  monkeypatch):
    first = snapshot(warehouse)
    again = build_warehouse(spark, sources, "wh_small", f"{tmp_root}/wh_small")
    assert snapshot(again) == first

    original = TableStore.write_version

    def stop_at_fact(self, name, *args):
        if name == "fact_order_line":
            raise RuntimeError("stopped")
        return original(self, name, *args)

    monkeypatch.setattr(TableStore, "write_version", stop_at_fact)
    with pytest.raises(RuntimeError):
        build_warehouse(spark, sources, "wh_restart", f"{tmp_root}/wh_restart")
    monkeypatch.setattr(TableStore, "write_version", original)
    restarted = build_warehouse(spark, sources, "wh_restart", f"{tmp_root}/wh_restart")
    assert snapshot(restarted) == first


def test_partitioned_fact_is_pruned_by_the_ship_year_filter(spark, tmp_root):
    from starmetrics.plans import order_metrics
    from starmetrics.plans.warehouse import PARTITIONED_BY_SHIP_DATE
    from tests.conftest import data_root

    src = SourceTables(spark, f"{data_root()}/sf0.001")
    one_year = ("1997-01-01", "1997-12-31")
    plain = build_warehouse(spark, src, "wh_plain", f"{tmp_root}/wh_plain", one_year)
    laid_out = build_warehouse(spark, src, "wh_parts", f"{tmp_root}/wh_parts", one_year,
                               fact_layout=PARTITIONED_BY_SHIP_DATE)
    assert snapshot(laid_out) == snapshot(plain)
    query = order_metrics.regional_revenue(order_metrics.bind_order_metrics(laid_out.tables()))
    assert "dynamicpruning" in query._jdf.queryExecution().executedPlan().toString().lower()
    expected = order_metrics.regional_revenue(order_metrics.bind_order_metrics(plain.tables()))
    assert query.collect() == expected.collect()
    again = build_warehouse(spark, src, "wh_parts", f"{tmp_root}/wh_parts", one_year,
                            fact_layout=PARTITIONED_BY_SHIP_DATE)
    assert snapshot(again) == snapshot(plain)


def test_co_bucketed_order_join_needs_no_shuffle(spark, tmp_root):
    from starmetrics.plans import order_metrics
    from starmetrics.plans.warehouse import order_bucketing
    from tests.conftest import data_root

    src = SourceTables(spark, f"{data_root()}/sf0.001")
    plain = build_warehouse(spark, src, "wh_plain2", f"{tmp_root}/wh_plain2")
    bucketed = build_warehouse(spark, src, "wh_buckets", f"{tmp_root}/wh_buckets",
                               layouts=order_bucketing(8))
    assert snapshot(bucketed) == snapshot(plain)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        view = order_metrics.bind_order_metrics(bucketed.tables())
        query = order_metrics.slice_by(view, "Order Status")
        plan = query._jdf.queryExecution().executedPlan().toString()
        expected = order_metrics.slice_by(order_metrics.bind_order_metrics(plain.tables()),
                                          "Order Status")
        assert sorted(query.collect()) == sorted(expected.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    join_side = plan.split("SortMergeJoin", 1)[1]
    assert "Exchange" not in join_side


def test_a_delivery_without_lines_builds_an_empty_fact(spark, tmp_root):
    from starmetrics.plans import order_metrics

    tables = small_sources()
    tables["lineitem"] = []
    src = SourceTables(spark, write_sources(spark, tables))
    wh = build_warehouse(spark, src, "wh_empty", f"{tmp_root}/wh_empty")
    assert wh.table("fact_order_line").count() == 0
    totals = order_metrics.grand_totals(order_metrics.bind_order_metrics(wh.tables())).first()
    assert (totals.total_orders, totals.total_line_items, totals.total_net_amount,
            totals.average_order_value) == (0, 0, None, None)


def test_a_stored_warehouse_can_be_attached_again(spark, sources, warehouse, tmp_root):
    from starmetrics.plans.warehouse import attach_warehouse

    before = snapshot(warehouse)
    for name in TABLES:  # external tables: dropping the entries keeps the files
        spark.sql(f"DROP TABLE wh_small.{name}")
    attached = attach_warehouse(spark, "wh_small", f"{tmp_root}/wh_small")
    assert snapshot(attached) == before


def test_a_stopped_rebuild_changes_nothing_for_readers(spark, tmp_root, monkeypatch):
    from starmetrics.plans.warehouse import attach_warehouse

    location = f"{tmp_root}/wh_stopped"
    first = build_warehouse(spark, SourceTables(spark, write_sources(spark, small_sources())), "wh_stopped", location)
    before = snapshot(first)
    later = small_sources()
    later["customer"].insert(0, {**later["customer"][0], "c_custkey": 1, "c_name": "New"})  # shifts every id
    write = TableStore.write_version

    def stop_at_the_fact(self, name, *args):
        if name == "fact_order_line":
            raise RuntimeError("stopped")
        return write(self, name, *args)

    monkeypatch.setattr(TableStore, "write_version", stop_at_the_fact)
    delivery = SourceTables(spark, write_sources(spark, later))
    with pytest.raises(RuntimeError, match="stopped"):
        build_warehouse(spark, delivery, "wh_stopped", location)
    monkeypatch.undo()
    assert snapshot(first) == before == snapshot(attach_warehouse(spark, "wh_stopped", location))
    second = build_warehouse(spark, delivery, "wh_stopped", location)
    assert second.build != first.build
    assert snapshot(first) == before != snapshot(second) == snapshot(attach_warehouse(spark, "wh_stopped", location))


def test_jobs_read_a_stored_warehouse_without_sources(spark, warehouse, tmp_root):
    from starmetrics import jobs

    jobs.open_stored_warehouse(spark, "/no/such/folder", f"{tmp_root}/wh_small", "wh_small")
    assert jobs.warehouse_row_counts(spark, "/no/such/folder").count() == 6


def test_identical_records_of_a_hot_order_spread_over_the_salts(spark, sources, warehouse):
    from starmetrics.plans.warehouse import LoadSkew, fact_rows

    line = sources["lineitem"].where("l_orderkey = 100 and l_partkey = 1 and l_suppkey = 1").limit(1)
    copies = line.crossJoin(spark.range(5000)).drop("id")
    dims = [warehouse.table(t) for t in ("dim_order_header", "dim_part", "dim_supplier", "dim_customer", "dim_date")]
    plain, salted = (fact_rows(copies, *dims, skew=skew) for skew in (LoadSkew(), LoadSkew(orders=(100,), parts=(1,))))
    assert salted.count() == plain.count() >= 5000
    assert "_line_salt" in salted._jdf.queryExecution().optimizedPlan().toString()
    assert "_line_salt" not in salted.columns


def test_only_the_order_lookup_shuffles_the_lines(spark, sources, warehouse):
    from starmetrics.plans.warehouse import fact_rows

    dims = [warehouse.table(t) for t in ("dim_order_header", "dim_part", "dim_supplier", "dim_customer", "dim_date")]
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, -1)
    try:
        plan = fact_rows(sources["lineitem"], *dims)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    assert plan.count("SortMergeJoin") == 2  # customers with orders, and those with the lines


def test_view_rows_join_large_tables_first_and_calendars_last(warehouse):
    from starmetrics.plans import order_metrics

    rows = order_metrics.view_rows(order_metrics.bind_order_metrics(warehouse.tables()))
    last_first = re.findall(r"Join LeftOuter, \((\w+)#", rows._jdf.queryExecution().analyzed().toString())
    assert last_first == ["ship_date_id", "supplier_id", "part_id", "customer_id", "order_header_id"]


def test_foreign_keys_of_parents_with_gaps_repeats_or_no_rows(spark):
    lines = spark.createDataFrame([(1, 1), (3, 3), (4, 9), (None, 3), (0, None)], "a int, b int")
    parents = {"gap": [1, 2, 4], "full": [2, 1, 3, 4, 4], "empty": []}
    frames = {name: spark.createDataFrame([(i,) for i in ids], "id bigint") for name, ids in parents.items()}
    found = foreign_key_violations(lines, {f"{column}_{name}": (column, frame, "id")
                                           for name, frame in frames.items() for column in "ab"})
    assert [tuple(r) for r in found.collect()] == [
        ("a_gap", 2), ("b_gap", 3), ("a_full", 1), ("b_full", 1), ("a_empty", 4), ("b_empty", 4)]

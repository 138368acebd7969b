import pytest
from pyspark.sql import functions as F

from starmetrics import jobs
from starmetrics.plans.dimension_upsert import upsert_dimension_report
from starmetrics.plans.warehouse import build_dim_customer
from starmetrics.sources.catalog import TableStore
from starmetrics.sources.schemas import WAREHOUSE_SCHEMAS
from starmetrics.sources.tables import SourceTables
from tests.builders import D, small_sources, write_sources
from tests.conftest import data_root


def test_upsert_keeps_ids_and_adds_new_rows_after_the_largest(spark, tmp_root):
    first = small_sources()
    later = small_sources()
    # Made-up new customer delivered later, plus a changed balance for key 900.
    later["customer"].append({"c_custkey": 5, "c_name": "Fay", "c_address": "a",
                              "c_nationkey": 0, "c_phone": "10-5", "c_acctbal": D("1.00"),
                              "c_mktsegment": "RETAIL", "c_comment": "c"})
    for row in later["customer"]:
        if row["c_custkey"] == 900:
            row["c_acctbal"] = D("6.00")
    src1 = SourceTables(spark, write_sources(spark, first))
    src2 = SourceTables(spark, write_sources(spark, later))
    store = TableStore(spark, "wh_upsert", f"{tmp_root}/wh_upsert")
    store.ensure_namespace()
    store.replace("dim_customer", build_dim_customer(src1["customer"], src1["nation"],
                                                     src1["region"]),
                  WAREHOUSE_SCHEMAS["dim_customer"])
    before = {tuple(r)[1:]: r.customer_id for r in store.table("dim_customer").collect()}
    report = upsert_dimension_report(
        store, "dim_customer", build_dim_customer(src2["customer"], src2["nation"], src2["region"]))
    rows = report.collect()
    ids = {r.customer_id: r for r in rows}
    assert len(ids) == len(rows)
    assert {i: r.customer_key for i, r in ids.items() if r.change != "added"} == {
        i: attrs[0] for attrs, i in before.items()}
    assert [(r.customer_key, r.customer_id) for r in rows if r.change == "added"] == [(5, max(before.values()) + 1)]
    assert [(r.customer_key, r.account_balance) for r in rows if r.change == "updated"] == [(900, D("6.00"))]
    again = upsert_dimension_report(
        store, "dim_customer", build_dim_customer(src2["customer"], src2["nation"], src2["region"]))
    assert again.filter(F.col("change") != "kept").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_approximate_orders_stay_within_five_percent(spark, scale):
    source_dir = f"{data_root()}/{scale}"
    approx = {(r.customer_region, r.ship_year): r for r in
              jobs.approx_orders_by_region_year(spark, source_dir).collect()}
    view = jobs._view(spark, source_dir)
    exact = {(r.customer_region, r.ship_year): r for r in
             view.query(["Customer Region", "Ship Year"],
                        ["Total Orders", "Total Net Amount"]).collect()}
    assert approx.keys() == exact.keys()
    for key, row in exact.items():
        assert abs(approx[key].approx_orders - row.total_orders) <= 0.05 * row.total_orders
        assert approx[key].total_net_amount == row.total_net_amount

"""Catalog tables, renames, temp views, and measures that add up across slices."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmetrics import jobs
from starmetrics.plans import order_metrics
from starmetrics.sources.catalog import Build, TableStore
from starmetrics.sources.schemas import WAREHOUSE_SCHEMAS
from starmetrics.sources.tables import conform, rename
from tests.conftest import data_root


def test_create_append_and_replace_tables(spark, tmp_root):
    store = TableStore(spark, "wh_tables", f"{tmp_root}/wh_tables")
    store.ensure_namespace()
    schema = WAREHOUSE_SCHEMAS["dim_supplier"]
    store.create_table("dim_supplier", schema)
    store.create_table("dim_supplier", schema)  # exists already: nothing happens
    assert store.table("dim_supplier").count() == 0
    rows = spark.createDataFrame([(1, 10, "S", "1", Decimal("1.00"), "N", "R")], schema)
    store.publish(Build({"dim_supplier": store.write_version("dim_supplier", rows)}), WAREHOUSE_SCHEMAS)
    for batch in ("monday", "tuesday", "monday"):  # the first one is delivered again
        store.append("dim_supplier", rows.select(*reversed(rows.columns)), batch, WAREHOUSE_SCHEMAS)
    assert store.table("dim_supplier").count() == 3
    store.merge_batches("dim_supplier", WAREHOUSE_SCHEMAS)
    build = store.append("dim_supplier", rows, "tuesday", WAREHOUSE_SCHEMAS)
    assert build.parts("dim_supplier") == [build.versions["dim_supplier"]]
    assert store.table("dim_supplier").count() == 3
    assert store.table("dim_supplier").columns == [f.name for f in schema.fields]
    store.replace("dim_supplier", rows)
    assert store.table("dim_supplier").count() == 1


def test_rename_and_conform(spark):
    df = spark.createDataFrame([(1, "2.50")], "s_suppkey int, s_acctbal string")
    renamed = rename(df, {"supplier_key": "s_suppkey", "account_balance": "s_acctbal"})
    typed = conform(renamed, WAREHOUSE_SCHEMAS["dim_supplier"].__class__(
        [WAREHOUSE_SCHEMAS["dim_supplier"]["supplier_key"],
         WAREHOUSE_SCHEMAS["dim_supplier"]["account_balance"]]))
    assert typed.dtypes == [("supplier_key", "bigint"), ("account_balance", "decimal(18,2)")]
    assert tuple(typed.first()) == (1, Decimal("2.50"))
    with pytest.raises(ValueError, match="missing"):
        conform(df, WAREHOUSE_SCHEMAS["dim_supplier"])


@pytest.fixture(scope="module")
def view(spark):
    return jobs._view(spark, f"{data_root()}/sf0.01")


def test_registered_rows_answer_sql(spark, view):
    view.register("order_rows", columns=["net_amount"])
    by_sql = spark.sql("SELECT `Customer Region` AS r, sum(net_amount) AS n FROM order_rows "
                       "GROUP BY `Customer Region`").collect()
    by_view = view.query(["Customer Region"], ["Total Net Amount"]).collect()
    assert sorted(map(tuple, by_sql)) == sorted(map(tuple, by_view))


ADDITIVE = ["Total Line Items", "Total Quantity", "Total Extended Amount",
            "Total Discount Amount", "Total Net Amount", "Total Gross Revenue"]


def test_additive_measures_sum_to_the_grand_total_along_every_dimension(view):
    declared = [d.name for d in order_metrics.order_metric_view(extended=False).dimensions]
    total = tuple(view.query(measures=ADDITIVE).first())
    labels = [m.lower().replace(" ", "_") for m in ADDITIVE]
    for dimension in declared:
        sliced = view.query([dimension], ADDITIVE).agg(*[F.sum(c) for c in labels]).first()
        assert tuple(sliced) == total, dimension


def test_duplicate_audit_tells_versions_apart_by_their_null_pattern(spark):
    from starmetrics.plans.load_quality import duplicate_record_audit
    from starmetrics.sources.schemas import SOURCE_SCHEMAS
    from tests.builders import line

    # Made-up records: a redelivery, and two versions that differ only in
    # which date is missing.
    rows = [line(1, 1), line(1, 1), line(2, 1, ship=None, commit="1997-03-03"),
            line(2, 1, ship="1997-03-03", commit=None), line(3, 1)]
    schema = SOURCE_SCHEMAS["lineitem"]
    df = spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)
    got = {r.key_class: (r.line_keys, r.records, r.surplus_records)
           for r in duplicate_record_audit(df).collect()}
    assert got == {"single": (1, 1, 0), "repeated": (1, 2, 1), "corrected": (1, 2, 1)}

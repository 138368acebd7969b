"""Salted lookups give exactly the plain join's rows."""

from pyspark.sql import functions as F

from starmetrics import jobs
from starmetrics.operators.skew import hot_keys, salted_join
from starmetrics.plans import load_quality
from starmetrics.plans.warehouse import LoadSkew, build_fact_order_line
from tests.conftest import data_root


def rows(df):
    return sorted((tuple((v is None, v if v is not None else 0) for v in r)
                   for r in df.collect()), key=str)


def test_hot_keys_finds_a_dominant_key(spark):
    # Made-up column: key 1 on a third of the rows, the rest spread thin.
    df = spark.range(30000).select(F.when(F.col("id") % 3 == 0, F.lit(1))
                                   .otherwise(F.col("id")).alias("k"))
    assert hot_keys(df, "k", sample_fraction=0.1) == [1]
    assert hot_keys(spark.range(100).withColumnRenamed("id", "k"), "k") == []


def test_salted_join_equals_plain_join_for_inner_and_left(spark):
    left = spark.createDataFrame([(k % 4 if k % 2 else 1, k) for k in range(200)] + [(None, -1)],
                                 "k bigint, v bigint")
    right = spark.createDataFrame([(1, "a"), (1, "b"), (3, "c")], "rk bigint, name string")
    for how in ("inner", "left"):
        plain = left.join(right, F.col("k") == F.col("rk"), how)
        salted = salted_join(left, right, "k", "rk", [1, 3], how, buckets=5)
        assert rows(salted) == rows(plain)


def test_salted_fact_load_and_outcomes_equal_the_plain_ones(spark):
    source_dir = f"{data_root()}/sf0.01"
    wh = jobs.warehouse_for(spark, source_dir)
    li = jobs.sources(spark, source_dir)["lineitem"]
    dims = [wh.table(n) for n in ("dim_order_header", "dim_part", "dim_supplier",
                                  "dim_customer", "dim_date")]
    hot = LoadSkew(parts=(1, 2), suppliers=(1,), customers=(1,), orders=(1, 2, 3))
    plain = build_fact_order_line(li, *dims, skew=LoadSkew())
    salted = build_fact_order_line(li, *dims, skew=hot)
    assert rows(salted) == rows(plain)
    assert rows(load_quality.line_outcomes(li, *dims, skew=hot)) == rows(
        load_quality.line_outcomes(li, *dims, skew=LoadSkew()))


def test_a_group_of_copies_dedups_before_the_range_shuffle(spark):
    from starmetrics.operators.surrogate_keys import with_surrogate_key

    # Made-up rows: one row copied a third of the time among distinct ones.
    df = spark.range(3000).select(F.when(F.col("id") % 3 == 0, F.lit(-1)).otherwise(F.col("id"))
                                  .alias("k"))
    keyed = with_surrogate_key(df, "id", distinct=True, num_partitions=4, checkpoint=False)
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    before_range = plan.split("rangepartitioning", 1)[1]
    assert "HashAggregate" in before_range  # the copies collapse before the range exchange
    assert keyed.count() == 2001

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmetrics.functions import amounts, calendar
from starmetrics.operators.surrogate_keys import with_surrogate_key

D = Decimal


def test_line_amounts_round_each_amount_half_up(spark):
    rows = [(D("10.10"), D("0.05"), D("0.08")), (D("100.00"), D("0.10"), D("0.08")),
            (D("0.00"), D("0.00"), D("0.00")), (D("50.00"), None, D("0.02"))]
    df = spark.createDataFrame(rows, "price decimal(18,2), discount decimal(18,2), tax decimal(18,2)")
    price, discount, tax = F.col("price"), F.col("discount"), F.col("tax")
    out = df.select(amounts.net_amount(price, discount).alias("net"),
                    amounts.discount_amount(price, discount).alias("disc"),
                    amounts.gross_revenue(price, tax, discount).alias("gross")).collect()
    assert [tuple(r) for r in out] == [
        (D("9.60"), D("0.51"), D("10.40")),  # net + discount is a cent above the price
        (D("90.00"), D("10.00"), D("98.00")),
        (D("0.00"), D("0.00"), D("0.00")),
        (None, None, None),
    ]


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_surrogate_keys_rank_business_keys_in_any_partitioning(spark, partitions):
    df = spark.createDataFrame([(900, "a"), (7, "b"), (42, "c")], "k bigint, v string")
    df = df.repartition(partitions)
    got = {r.k: r.id for r in with_surrogate_key(df, "id", num_partitions=partitions).collect()}
    assert got == {7: 1, 42: 2, 900: 3}


def test_surrogate_keys_match_a_global_rank_and_collapse_repeats(spark):
    rows = [(k % 97, f"n{k % 5}" if k % 11 else None) for k in range(0, 3000, 7)]
    rows += rows[:50]  # exact repeats
    df = spark.createDataFrame(rows, "k bigint, v string")
    keyed = with_surrogate_key(df, "id", distinct=True, num_partitions=5, start=10)
    got = {(r.k, r.v): r.id for r in keyed.collect()}
    distinct = sorted(set(rows), key=lambda r: (r[0], r[1] is not None, r[1] or ""))
    expected = {row: 10 + i for i, row in enumerate(distinct)}
    assert got == expected


def test_calendar_parts_and_weekend(spark):
    df = spark.createDataFrame([("1997-01-04",), ("1997-06-01",), ("1997-06-02",)], "d string")
    d = F.to_date("d")
    out = df.select(calendar.weekday_name(d).alias("w"), calendar.is_weekend(d).alias("e"),
                    calendar.day_of_week(d).alias("n")).collect()
    assert [tuple(r) for r in out] == [("Saturday", True, 7), ("Sunday", True, 1),
                                       ("Monday", False, 2)]


def test_date_sequence_is_inclusive(spark):
    out = spark.range(1).select(F.explode(calendar.date_sequence("1998-12-30", "1999-01-01"))
                                .alias("d")).collect()
    assert [str(r.d) for r in out] == ["1998-12-30", "1998-12-31", "1999-01-01"]


def test_calendar_bounds_edges(spark):
    from starmetrics.plans.warehouse import build_dim_date

    assert build_dim_date(spark, "1998-12-31", "1998-01-01").count() == 0
    one = build_dim_date(spark, "1996-02-29", "1996-02-29").collect()
    assert [(r.date_id, str(r.date_key), r.weekday_name, r.is_weekend) for r in one] == [
        (1, "1996-02-29", "Thursday", False)]
    full = build_dim_date(spark)
    assert full.count() == 2557
    assert full.filter("month = 2 AND day = 29").count() == 2  # 1992 and 1996
    assert full.agg({"date_id": "max"}).first()[0] == 2557

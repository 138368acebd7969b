from decimal import Decimal

from pyspark.sql import functions as F

from starmetrics.functions.formats import Format, format_measure


def render(spark, value, ddl, fmt):
    df = spark.createDataFrame([(value,)], f"x {ddl}")
    return df.select(format_measure(F.col("x"), fmt, df.schema["x"].dataType)).first()[0]


def test_number_currency_and_percentage_formats(spark):
    number_max = Format("number", "max", 2)
    usd_exact = Format("currency", "exact", 2, "USD")
    usd_max = Format("currency", "max", 2, "USD")
    pct = Format("percentage", "max", 2)
    scaled = Format("percentage", "max", 2, scaled=True)
    every = Format("number", "all")
    assert render(spark, 1234.5, "double", number_max) == "1,234.5"
    assert render(spark, 25.376167, "double", number_max) == "25.38"
    assert render(spark, 1234.0, "double", number_max) == "1,234"
    assert render(spark, Decimal("1234.50"), "decimal(28,2)", usd_exact) == "$1,234.50"
    assert render(spark, Decimal("1234.50"), "decimal(28,2)", usd_max) == "$1,234.5"
    assert render(spark, 4.07332, "double", usd_max) == "$4.07"
    assert render(spark, Decimal("-1.50"), "decimal(28,2)", usd_max) == "-$1.5"
    assert render(spark, 0.0512, "double", pct) == "5.12%"
    assert render(spark, 4.997356, "double", scaled) == "5%"
    assert render(spark, 6000, "bigint", every) == "6,000"
    assert render(spark, None, "double", usd_max) is None


def test_hidden_group_separator(spark):
    assert render(spark, 1234567.891, "double", Format("number", "exact", 1,
                                                       hide_group_separator=True)) == "1234567.9"


def _python_format(value, fmt):
    """Plain-Python rendering of the format rules, for comparison."""
    from decimal import ROUND_HALF_UP

    if value is None:
        return None
    x = Decimal(value)
    if fmt.type == "percentage" and not fmt.scaled:
        x = x * 100
    if fmt.decimal_places == "all":
        digits = format(abs(x).normalize(), "f")
    else:
        q = abs(x).quantize(Decimal(1).scaleb(-fmt.places), rounding=ROUND_HALF_UP)
        digits = format(q, "f")
        if fmt.decimal_places == "max" and "." in digits:
            digits = digits.rstrip("0").rstrip(".")
    whole, _, frac = digits.partition(".")
    grouped = f"{int(whole):,}" + (f".{frac}" if frac else "")
    negative = x < 0 if fmt.decimal_places == "all" else Decimal(digits) != 0 and x < 0
    sign = "-" if negative else ""
    symbol = "$" if fmt.type == "currency" else ""
    suffix = "%" if fmt.type == "percentage" else ""
    return f"{sign}{symbol}{grouped}{suffix}"


def test_formats_match_a_plain_python_rendering(spark):
    import random

    rng = random.Random(7)
    values = [Decimal(rng.randint(-10**11, 10**11)) / 100 for _ in range(300)]
    # Made-up edge values: halves at the rounding place, zeros, tiny negatives.
    values += [Decimal("0.005"), Decimal("-0.005"), Decimal("1234.5"), Decimal("0"),
               Decimal("-0.004"), Decimal("999.995"), None]
    formats = [Format("number", "max", 2), Format("currency", "exact", 2, "USD"),
               Format("currency", "max", 2, "USD"), Format("percentage", "max", 2),
               Format("number", "all")]
    df = spark.createDataFrame([(v,) for v in values], "x decimal(28,3)")
    dtype = df.schema["x"].dataType
    cols = [format_measure(F.col("x"), f, dtype).alias(f"f{i}") for i, f in enumerate(formats)]
    rows = df.select("x", *cols).collect()
    for row in rows:
        for i, f in enumerate(formats):
            expected = _python_format(row.x, f)
            assert row[f"f{i}"] == expected, (row.x, f, row[f"f{i}"], expected)

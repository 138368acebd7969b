"""Compare Spark results with DuckDB reference results as multisets or sequences."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

SOURCE_TABLES = ("src_region", "src_nation", "src_customer", "src_supplier", "src_part",
                 "src_orders", "src_lineitem", "events")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


# DuckDB result types and the Spark types they stand for.
DUCK_TO_SPARK = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string",
                 "DATE": "date", "BOOLEAN": "boolean", "TIMESTAMP": "timestamp_ntz"}


def spark_type_of(duck_type: str) -> str:
    if duck_type.startswith("DECIMAL"):
        return duck_type.lower().replace(" ", "")
    return DUCK_TO_SPARK.get(duck_type, duck_type.lower())


def _key(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        return (1, f"{value:.6g}")
    if isinstance(value, (Decimal, int)) and not isinstance(value, bool):
        return (1, f"{float(value):.12g}")
    return (1, str(value))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, dt.datetime) or isinstance(b, dt.datetime):
        return a == b
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(a) == Decimal(b)
    return a == b


def assert_rows_match(actual, expected, ordered: bool = False, label: str = ""):
    actual = [tuple(r) for r in actual]
    expected = [tuple(r) for r in expected]
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=lambda r: tuple(_key(v) for v in r))
        expected = sorted(expected, key=lambda r: tuple(_key(v) for v in r))
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"{label}: row {i} width {len(a)} != {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            assert _close(x, y), f"{label}: row {i} col {j}: {x!r} != {y!r}\n{a}\n{e}"

"""Small source tables built by tests: made-up rows, written as Parquet folders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import SparkSession

from starmetrics.sources.schemas import SOURCE_SCHEMAS

D = Decimal


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _row(name: str, values: dict):
    return tuple(values.get(f.name) for f in SOURCE_SCHEMAS[name].fields)


def write_sources(spark: SparkSession, tables: dict[str, list[dict]]) -> str:
    """Write each source's rows to ``<tmp>/src_<name>.parquet``; return the folder."""
    folder = tempfile.mkdtemp(prefix="run-")
    for name in SOURCE_SCHEMAS:
        rows = [_row(name, r) for r in tables.get(name, [])]
        spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).coalesce(1).write.parquet(
            os.path.join(folder, f"src_{name}.parquet"))
    return folder


def geography():
    """Two made-up regions and three nations, one pointing to a missing region."""
    return {
        "region": [{"r_regionkey": 0, "r_name": "NORTH", "r_comment": "c"},
                   {"r_regionkey": 1, "r_name": "SOUTH", "r_comment": "c"}],
        "nation": [{"n_nationkey": 0, "n_name": "ALPHA", "n_regionkey": 0, "n_comment": "c"},
                   {"n_nationkey": 1, "n_name": "BETA", "n_regionkey": 1, "n_comment": "c"},
                   {"n_nationkey": 9, "n_name": "LOST", "n_regionkey": 7, "n_comment": "c"}],
    }


def line(orderkey, linenumber, partkey=1, suppkey=1, qty="1", price="10.00", discount="0.05",
         tax="0.08", ship="1997-03-03", commit="1997-03-01", receipt="1997-03-05",
         mode="AIR", ingest="1997-03-04T00:00:00"):
    return {
        "l_orderkey": orderkey, "l_partkey": partkey, "l_suppkey": suppkey,
        "l_linenumber": linenumber, "l_quantity": D(qty), "l_extendedprice": D(price),
        "l_discount": None if discount is None else D(discount), "l_tax": D(tax),
        "l_returnflag": "N", "l_linestatus": "O",
        "l_shipdate": None if ship is None else day(ship),
        "l_commitdate": None if commit is None else day(commit),
        "l_receiptdate": None if receipt is None else day(receipt),
        "l_shipinstruct": "NONE", "l_shipmode": mode, "l_comment": "x",
        "l_ingest_ts": dt.datetime.fromisoformat(ingest),
    }


def small_sources():
    """A made-up delivery exercising repeats, second versions, orphans and dates."""
    tables = geography()
    tables["customer"] = [
        {"c_custkey": 900, "c_name": "Cara", "c_address": "a", "c_nationkey": 0,
         "c_phone": "10-1", "c_acctbal": D("5.00"), "c_mktsegment": "RETAIL", "c_comment": "c"},
        {"c_custkey": 900, "c_name": "Cara", "c_address": "a", "c_nationkey": 0,
         "c_phone": "10-1", "c_acctbal": D("5.00"), "c_mktsegment": "RETAIL", "c_comment": "c"},
        {"c_custkey": 7, "c_name": "Dev", "c_address": "a", "c_nationkey": 1,
         "c_phone": "11-1", "c_acctbal": D("-3.00"), "c_mktsegment": "retail", "c_comment": "c"},
        {"c_custkey": 7, "c_name": "Dev", "c_address": "a", "c_nationkey": 1,
         "c_phone": "11-2", "c_acctbal": D("4.00"), "c_mktsegment": "retail", "c_comment": "c"},
        {"c_custkey": 42, "c_name": "Eli", "c_address": "a", "c_nationkey": 9,
         "c_phone": None, "c_acctbal": None, "c_mktsegment": "RETAIL ", "c_comment": "c"},
    ]
    tables["supplier"] = [
        {"s_suppkey": 1, "s_name": "S1", "s_address": "a", "s_nationkey": 1, "s_phone": "1",
         "s_acctbal": D("1.00"), "s_comment": None},
        {"s_suppkey": 2, "s_name": "S2", "s_address": "a", "s_nationkey": 40, "s_phone": "2",
         "s_acctbal": D("1.00"), "s_comment": "c"},
    ]
    tables["part"] = [
        {"p_partkey": 1, "p_name": "bolt", "p_mfgr": "M", "p_brand": "B1", "p_type": "T",
         "p_size": 1, "p_container": None, "p_retailprice": D("1.00"), "p_comment": "c"},
    ]
    tables["orders"] = [
        {"o_orderkey": 100, "o_custkey": 900, "o_orderstatus": "F", "o_totalprice": D("1.00"),
         "o_orderdate": day("1997-01-01"), "o_orderpriority": "P1", "o_clerk": None,
         "o_shippriority": 0, "o_comment": "c"},
        {"o_orderkey": 200, "o_custkey": 7, "o_orderstatus": "O", "o_totalprice": D("1.00"),
         "o_orderdate": day("1997-01-01"), "o_orderpriority": "P2", "o_clerk": "CLK-1",
         "o_shippriority": 1, "o_comment": "c"},
        {"o_orderkey": 300, "o_custkey": 42, "o_orderstatus": "O", "o_totalprice": D("1.00"),
         "o_orderdate": day("1997-01-01"), "o_orderpriority": "P2", "o_clerk": "CLK-1",
         "o_shippriority": 1, "o_comment": "c"},
    ]
    tables["lineitem"] = [
        line(100, 1),                                   # loads once
        line(100, 1),                                   # exact repeat: loads again
        line(100, 1, price="20.00", ingest="1997-04-01T00:00:00"),  # correction
        line(200, 1),                                   # customer 7 has two rows: two facts
        line(300, 1),                                   # customer 42 has no nation row
        line(999, 1),                                   # unknown order
        line(100, 2, partkey=5),                        # unknown part
        line(100, 3, suppkey=2),                        # supplier without nation
        line(100, 4, ship=None),                        # null ship date
        line(100, 5, ship="1998-12-31", receipt="1999-01-01"),  # receipt after the calendar
        line(100, 6, commit="1991-12-31"),              # commit before the calendar
    ]
    return tables

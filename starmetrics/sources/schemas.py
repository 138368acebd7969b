"""Declared schemas of the raw sources and of the warehouse tables.

Raw sources are normalized order-management relations as a warehouse load
receives them.  Money, quantity, discount and tax arrive as ``decimal(18,2)``;
keys are ``bigint`` except nation and region keys, which are ``int``.

Warehouse tables follow the star-schema DDL: every dimension starts with its
generated surrogate key (``*_id``) followed by the business key (``*_key``).
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = "decimal(18,2)"
RATE = "decimal(5,2)"

_TYPES: dict[str, DataType] = {
    "int": IntegerType(),
    "bigint": LongType(),
    "string": StringType(),
    "date": DateType(),
    "boolean": BooleanType(),
    "timestamp_ntz": TimestampNTZType(),
    MONEY: DecimalType(18, 2),
    RATE: DecimalType(5, 2),
}


def _schema(columns: str) -> StructType:
    """Schema from ``name type, ...`` over the handful of types the tables use."""
    fields = []
    for item in re.split(r",\s*(?![^()]*\))", columns.strip()):
        name, type_name = item.split(None, 1)
        fields.append(StructField(name, _TYPES[type_name.strip()], True))
    return StructType(fields)


SOURCE_SCHEMAS: dict[str, StructType] = {
    "region": _schema("r_regionkey int, r_name string, r_comment string"),
    "nation": _schema("n_nationkey int, n_name string, n_regionkey int, n_comment string"),
    "customer": _schema(
        "c_custkey bigint, c_name string, c_address string, c_nationkey int, "
        f"c_phone string, c_acctbal {MONEY}, c_mktsegment string, c_comment string"
    ),
    "supplier": _schema(
        "s_suppkey bigint, s_name string, s_address string, s_nationkey int, "
        f"s_phone string, s_acctbal {MONEY}, s_comment string"
    ),
    "part": _schema(
        "p_partkey bigint, p_name string, p_mfgr string, p_brand string, p_type string, "
        f"p_size int, p_container string, p_retailprice {MONEY}, p_comment string"
    ),
    "orders": _schema(
        f"o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice {MONEY}, "
        "o_orderdate date, o_orderpriority string, o_clerk string, o_shippriority int, "
        "o_comment string"
    ),
    "lineitem": _schema(
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
        f"l_quantity {MONEY}, l_extendedprice {MONEY}, l_discount {MONEY}, l_tax {MONEY}, "
        "l_returnflag string, l_linestatus string, l_shipdate date, l_commitdate date, "
        "l_receiptdate date, l_shipinstruct string, l_shipmode string, l_comment string, "
        "l_ingest_ts timestamp_ntz"
    ),
}

WAREHOUSE_SCHEMAS: dict[str, StructType] = {
    "dim_date": _schema(
        "date_id bigint, date_key date, full_date date, year int, quarter int, month int, "
        "day int, weekday_name string, is_weekend boolean"
    ),
    "dim_customer": _schema(
        "customer_id bigint, customer_key bigint, customer_name string, market_segment string, "
        f"phone string, account_balance {MONEY}, nation string, region string"
    ),
    "dim_part": _schema(
        "part_id bigint, part_key bigint, part_name string, brand string, part_type string, "
        f"part_size int, container string, retail_price {MONEY}"
    ),
    "dim_supplier": _schema(
        "supplier_id bigint, supplier_key bigint, supplier_name string, phone string, "
        f"account_balance {MONEY}, nation string, region string"
    ),
    "dim_order_header": _schema(
        "order_header_id bigint, order_key bigint, customer_key bigint, order_status string, "
        f"order_amount {MONEY}, order_date_key date, order_priority string, clerk_name string, "
        "ship_priority int"
    ),
    "fact_order_line": _schema(
        "order_header_id bigint, line_number int, part_id bigint, supplier_id bigint, "
        f"customer_id bigint, extended_amount {MONEY}, discount_rate {RATE}, net_amount {MONEY}, "
        f"tax_rate {RATE}, discount_amount {MONEY}, gross_revenue {MONEY}, quantity int, "
        "ship_date_id bigint, commit_date_id bigint, receipt_date_id bigint, ship_mode string"
    ),
}

# Declared primary keys of the warehouse tables; the fact's key is composite.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "dim_date": ("date_id",),
    "dim_customer": ("customer_id",),
    "dim_part": ("part_id",),
    "dim_supplier": ("supplier_id",),
    "dim_order_header": ("order_header_id",),
    "fact_order_line": ("order_header_id", "line_number"),
}

# Business keys of the entity dimensions.
BUSINESS_KEYS: dict[str, str] = {
    "dim_customer": "customer_key",
    "dim_part": "part_key",
    "dim_supplier": "supplier_key",
    "dim_order_header": "order_key",
}

# Declared foreign keys of the fact: constraint -> (fact column, parent table, parent key).
FOREIGN_KEYS: dict[str, tuple[str, str, str]] = {
    "fk_order_header": ("order_header_id", "dim_order_header", "order_header_id"),
    "fk_part": ("part_id", "dim_part", "part_id"),
    "fk_supplier": ("supplier_id", "dim_supplier", "supplier_id"),
    "fk_customer": ("customer_id", "dim_customer", "customer_id"),
    "fk_ship_date": ("ship_date_id", "dim_date", "date_id"),
    "fk_commit_date": ("commit_date_id", "dim_date", "date_id"),
    "fk_receipt_date": ("receipt_date_id", "dim_date", "date_id"),
}

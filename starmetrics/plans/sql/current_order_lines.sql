, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY l_orderkey, l_linenumber ORDER BY l_ingest_ts DESC) AS nth FROM src_lineitem
),
counted AS (
  SELECT l_orderkey, l_linenumber, count(DISTINCT l_ingest_ts) AS versions FROM src_lineitem GROUP BY ALL
)
SELECT l_orderkey AS order_key, l_linenumber AS line_number, l_partkey AS part_key, l_suppkey AS supplier_key,
       CAST(trunc(l_quantity) AS INTEGER) AS quantity, CAST(l_extendedprice AS DECIMAL(18,2)) AS extended_amount,
       CAST(l_discount AS DECIMAL(5,2)) AS discount_rate, CAST(l_tax AS DECIMAL(5,2)) AS tax_rate,
       CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(18,2)) AS net_amount,
       l_shipdate AS ship_date, l_commitdate AS commit_date, l_receiptdate AS receipt_date, l_shipmode AS ship_mode,
       CAST(versions AS BIGINT) AS versions
FROM ranked JOIN counted USING (l_orderkey, l_linenumber) WHERE nth = 1

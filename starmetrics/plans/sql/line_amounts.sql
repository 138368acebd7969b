SELECT l_orderkey, l_linenumber, l_ingest_ts,
       CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(18,2)) AS net_amount,
       CAST(l_extendedprice * l_discount AS DECIMAL(18,2)) AS discount_amount,
       CAST(l_extendedprice * (1 + l_tax - l_discount) AS DECIMAL(18,2)) AS gross_revenue
FROM src_lineitem

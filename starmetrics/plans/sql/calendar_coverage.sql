SELECT 'o_orderdate' AS column_name, CAST(count(*) AS BIGINT) AS outside_rows FROM src_orders
  WHERE o_orderdate IS NOT NULL AND (o_orderdate < DATE '1992-01-01' OR o_orderdate > DATE '1998-12-31')
UNION ALL SELECT 'l_shipdate', count(*) FROM src_lineitem
  WHERE l_shipdate IS NOT NULL AND (l_shipdate < DATE '1992-01-01' OR l_shipdate > DATE '1998-12-31')
UNION ALL SELECT 'l_commitdate', count(*) FROM src_lineitem
  WHERE l_commitdate IS NOT NULL AND (l_commitdate < DATE '1992-01-01' OR l_commitdate > DATE '1998-12-31')
UNION ALL SELECT 'l_receiptdate', count(*) FROM src_lineitem
  WHERE l_receiptdate IS NOT NULL AND (l_receiptdate < DATE '1992-01-01' OR l_receiptdate > DATE '1998-12-31')

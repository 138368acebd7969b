, days AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '1992-01-01', DATE '2000-01-01', INTERVAL 1 DAY)),
lines AS (
  SELECT oh.order_header_id, l.l_shipdate AS shipped, l.l_receiptdate AS received,
         CAST(l.l_extendedprice * (1 - l.l_discount) AS DECIMAL(18,2)) AS net_amount
  FROM src_lineitem l
  JOIN dim_order_header oh ON l.l_orderkey = oh.order_key
  JOIN dim_customer c ON oh.customer_key = c.customer_key
  JOIN dim_part p ON l.l_partkey = p.part_key
  JOIN dim_supplier s ON l.l_suppkey = s.supplier_key
  WHERE l.l_shipdate IN (FROM days) AND l.l_commitdate IN (FROM days) AND l.l_receiptdate IN (FROM days)
)
SELECT m.month_end, CAST(count(shipped) AS BIGINT) AS lines_in_transit,
       CAST(count(DISTINCT order_header_id) AS BIGINT) AS orders_in_transit,
       CAST(coalesce(sum(net_amount), 0) AS DECIMAL(28,2)) AS net_amount_in_transit
FROM (SELECT DISTINCT last_day(d) AS month_end FROM days) m
LEFT JOIN lines ON shipped <= m.month_end AND received > m.month_end
GROUP BY m.month_end

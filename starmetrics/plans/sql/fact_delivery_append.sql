, arrived AS (
  SELECT year(l.l_ingest_ts) AS arrival_year, oh.order_header_id,
         CAST(l.l_extendedprice * (1 - l.l_discount) AS DECIMAL(18,2)) AS net_amount
  FROM src_lineitem l
  JOIN dim_order_header oh ON l.l_orderkey = oh.order_key
  JOIN dim_customer c ON oh.customer_key = c.customer_key
  JOIN dim_part p ON l.l_partkey = p.part_key
  JOIN dim_supplier s ON l.l_suppkey = s.supplier_key
  JOIN dim_date ds ON l.l_shipdate = ds.date_key
  JOIN dim_date dc ON l.l_commitdate = dc.date_key
  JOIN dim_date dr ON l.l_receiptdate = dr.date_key
),
years AS (SELECT year(l_ingest_ts) AS arrival_year, count(*) AS records FROM src_lineitem GROUP BY 1)
SELECT CAST(y.arrival_year AS INTEGER) AS arrival_year, CAST(any_value(y.records) AS BIGINT) AS source_records,
       CAST(count(*) FILTER (a.arrival_year = y.arrival_year) AS BIGINT) AS appended_rows,
       CAST(count(a.arrival_year) AS BIGINT) AS fact_rows,
       CAST(count(DISTINCT a.order_header_id) AS BIGINT) AS total_orders,
       CAST(coalesce(sum(a.net_amount), 0) AS DECIMAL(28,2)) AS total_net_amount
FROM years y LEFT JOIN arrived a ON a.arrival_year <= y.arrival_year
GROUP BY y.arrival_year

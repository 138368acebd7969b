SELECT table_name, row_count FROM (
  SELECT 'dim_date' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_date
  UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
  UNION ALL SELECT 'dim_part', count(*) FROM dim_part
  UNION ALL SELECT 'dim_supplier', count(*) FROM dim_supplier
  UNION ALL SELECT 'dim_order_header', count(*) FROM dim_order_header
  UNION ALL SELECT 'fact_order_line', count(*) FROM fact_order_line
) ORDER BY table_name

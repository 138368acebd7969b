SELECT table_name, CAST(business_key AS BIGINT) AS business_key, CAST(row_count AS BIGINT) AS row_count FROM (
  SELECT 'dim_customer' AS table_name, customer_key AS business_key, count(*) AS row_count FROM dim_customer GROUP BY customer_key
  UNION ALL SELECT 'dim_part', part_key, count(*) FROM dim_part GROUP BY part_key
  UNION ALL SELECT 'dim_supplier', supplier_key, count(*) FROM dim_supplier GROUP BY supplier_key
  UNION ALL SELECT 'dim_order_header', order_key, count(*) FROM dim_order_header GROUP BY order_key
) WHERE row_count > 1

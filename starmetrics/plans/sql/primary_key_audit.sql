SELECT table_name,
       CAST(coalesce(sum(CASE WHEN has_null THEN n END), 0) AS BIGINT) AS null_keys,
       CAST(count(CASE WHEN NOT has_null AND n > 1 THEN 1 END) AS BIGINT) AS repeated_values,
       CAST(coalesce(sum(CASE WHEN NOT has_null AND n > 1 THEN n - 1 END), 0) AS BIGINT) AS surplus_rows
FROM (
  SELECT 'dim_date' AS table_name, date_id IS NULL AS has_null, count(*) AS n FROM dim_date GROUP BY date_id
  UNION ALL SELECT 'dim_customer', customer_id IS NULL, count(*) FROM dim_customer GROUP BY customer_id
  UNION ALL SELECT 'dim_part', part_id IS NULL, count(*) FROM dim_part GROUP BY part_id
  UNION ALL SELECT 'dim_supplier', supplier_id IS NULL, count(*) FROM dim_supplier GROUP BY supplier_id
  UNION ALL SELECT 'dim_order_header', order_header_id IS NULL, count(*) FROM dim_order_header GROUP BY order_header_id
  UNION ALL SELECT 'fact_order_line', order_header_id IS NULL OR line_number IS NULL, count(*)
    FROM fact_order_line GROUP BY order_header_id, line_number
) GROUP BY table_name

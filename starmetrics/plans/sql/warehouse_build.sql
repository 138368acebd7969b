SELECT 'dim_date' AS table_name, CAST(NULL AS BIGINT) AS source_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM dim_date) AS loaded_rows
UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM src_customer), (SELECT count(*) FROM dim_customer)
UNION ALL SELECT 'dim_part', (SELECT count(*) FROM src_part), (SELECT count(*) FROM dim_part)
UNION ALL SELECT 'dim_supplier', (SELECT count(*) FROM src_supplier), (SELECT count(*) FROM dim_supplier)
UNION ALL SELECT 'dim_order_header', (SELECT count(*) FROM src_orders), (SELECT count(*) FROM dim_order_header)
UNION ALL SELECT 'fact_order_line', (SELECT count(*) FROM src_lineitem), (SELECT count(*) FROM fact_order_line)

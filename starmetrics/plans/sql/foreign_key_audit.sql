SELECT 'fk_order_header' AS constraint_name, CAST(count(*) AS BIGINT) AS orphan_rows FROM fact_order_line f
  WHERE f.order_header_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_order_header d WHERE d.order_header_id = f.order_header_id)
UNION ALL SELECT 'fk_part', count(*) FROM fact_order_line f
  WHERE f.part_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_part d WHERE d.part_id = f.part_id)
UNION ALL SELECT 'fk_supplier', count(*) FROM fact_order_line f
  WHERE f.supplier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_supplier d WHERE d.supplier_id = f.supplier_id)
UNION ALL SELECT 'fk_customer', count(*) FROM fact_order_line f
  WHERE f.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id = f.customer_id)
UNION ALL SELECT 'fk_ship_date', count(*) FROM fact_order_line f
  WHERE f.ship_date_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_id = f.ship_date_id)
UNION ALL SELECT 'fk_commit_date', count(*) FROM fact_order_line f
  WHERE f.commit_date_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_id = f.commit_date_id)
UNION ALL SELECT 'fk_receipt_date', count(*) FROM fact_order_line f
  WHERE f.receipt_date_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_id = f.receipt_date_id)

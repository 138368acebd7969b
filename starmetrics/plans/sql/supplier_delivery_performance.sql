, deliveries AS (
  SELECT s.supplier_key, s.supplier_name, f.net_amount, date_diff('day', c.date_key, r.date_key) AS days
  FROM fact_order_line f JOIN dim_supplier s USING (supplier_id)
  JOIN dim_date c ON f.commit_date_id = c.date_id JOIN dim_date r ON f.receipt_date_id = r.date_id
)
SELECT supplier_key, min(supplier_name) AS supplier_name, CAST(count(*) AS BIGINT) AS total_line_items,
       CAST(count(*) FILTER (days > 0) AS BIGINT) AS late_line_items,
       count(*) FILTER (days > 0) / count(*) AS late_share,
       avg(days) FILTER (days > 0) AS average_days_late,
       CAST(coalesce(sum(net_amount) FILTER (days > 0), 0) AS DECIMAL(28,2)) AS late_net_amount
FROM deliveries GROUP BY supplier_key

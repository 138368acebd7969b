SELECT supplier_region, ship_quarter,
       CAST(sum(gross_revenue) AS DECIMAL(28,2)) AS total_gross_revenue,
       CAST(sum(quantity) AS DOUBLE) / NULLIF(count(*), 0) AS average_quantity_per_line,
       CAST(count(DISTINCT order_header_id) AS BIGINT) AS total_orders
FROM star_rows WHERE order_status = 'F'
GROUP BY supplier_region, ship_quarter
ORDER BY total_gross_revenue DESC NULLS LAST, supplier_region ASC NULLS FIRST, ship_quarter ASC NULLS FIRST
LIMIT 10

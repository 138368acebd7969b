SELECT ship_year, ship_month,
       CAST(count(DISTINCT order_header_id) AS BIGINT) AS total_orders,
       CAST(count(*) AS BIGINT) AS total_line_items,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(net_amount) AS DECIMAL(28,2)) AS total_net_amount,
       CAST(sum(gross_revenue) AS DECIMAL(28,2)) AS total_gross_revenue,
       CAST(sum(net_amount) AS DOUBLE) / NULLIF(count(DISTINCT order_header_id), 0) AS average_order_value
FROM star_rows GROUP BY ship_year, ship_month

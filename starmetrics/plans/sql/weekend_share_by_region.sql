SELECT customer_region, ship_is_weekend, CAST(count(*) AS BIGINT) AS total_line_items,
       CAST(sum(net_amount) AS DECIMAL(28,2)) AS total_net_amount,
       CAST(count(DISTINCT order_header_id) AS BIGINT) AS total_orders
FROM star_rows GROUP BY customer_region, ship_is_weekend

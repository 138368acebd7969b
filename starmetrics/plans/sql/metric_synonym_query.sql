SELECT market_segment, ship_year,
       CAST(sum(net_amount) AS DOUBLE) / NULLIF(count(DISTINCT order_header_id), 0) AS average_order_value,
       CAST(sum(net_amount) AS DECIMAL(28,2)) AS total_net_amount,
       CAST(count(DISTINCT order_header_id) AS BIGINT) AS total_orders
FROM star_rows GROUP BY market_segment, ship_year

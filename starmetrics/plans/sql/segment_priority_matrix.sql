SELECT market_segment, order_priority,
       CAST(count(DISTINCT order_header_id) AS BIGINT) AS total_orders,
       CAST(sum(net_amount) AS DECIMAL(28,2)) AS total_net_amount,
       CAST(sum(net_amount) AS DOUBLE) / NULLIF(count(DISTINCT order_header_id), 0) AS average_order_value
FROM star_rows GROUP BY market_segment, order_priority

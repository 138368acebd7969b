SELECT ship_month, CAST(sum(net_amount) AS DECIMAL(28,2)) AS total_net_amount,
       CAST(count(DISTINCT order_header_id) AS BIGINT) AS total_orders,
       CAST(count(*) AS BIGINT) AS total_line_items
FROM star_rows
WHERE ship_year = 1997 AND ship_is_weekend AND market_segment = 'RETAIL'
GROUP BY ship_month ORDER BY ship_month

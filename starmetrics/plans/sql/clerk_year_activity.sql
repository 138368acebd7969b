SELECT clerk_name, ship_year, CAST(count(DISTINCT order_header_id) AS BIGINT) AS total_orders,
       CAST(sum(net_amount) AS DECIMAL(28,2)) AS total_net_amount
FROM star_rows GROUP BY clerk_name, ship_year

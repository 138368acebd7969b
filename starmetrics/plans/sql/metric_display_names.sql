SELECT customer_nation AS nation, customer_region AS region,
       CAST(sum(net_amount) AS DECIMAL(28,2)) AS total_net_amount,
       CAST(count(DISTINCT order_header_id) AS BIGINT) AS total_orders
FROM star_rows GROUP BY customer_nation, customer_region
ORDER BY region ASC NULLS FIRST, nation ASC NULLS FIRST

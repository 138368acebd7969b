SELECT c.customer_key, min(c.customer_name) AS customer_name,
       CAST(sum(f.net_amount) AS DECIMAL(28,2)) AS total_net_amount,
       CAST(count(DISTINCT f.order_header_id) AS BIGINT) AS total_orders
FROM fact_order_line f JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.customer_key
ORDER BY total_net_amount DESC NULLS LAST, c.customer_key ASC NULLS FIRST
LIMIT 100

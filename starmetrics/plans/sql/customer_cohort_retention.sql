, started AS (
  SELECT customer_key, year(min(order_date_key)) AS first_order_year FROM dim_order_header GROUP BY customer_key
)
SELECT CAST(s.first_order_year AS INTEGER) AS first_order_year, CAST(year(o.order_date_key) AS INTEGER) AS order_year,
       CAST(count(DISTINCT o.customer_key) AS BIGINT) AS active_customers, CAST(count(*) AS BIGINT) AS total_orders,
       CAST(sum(o.order_amount) AS DECIMAL(28,2)) AS total_order_amount,
       count(DISTINCT o.customer_key)
         / (SELECT count(*) FROM started t WHERE t.first_order_year = s.first_order_year) AS retention_rate
FROM dim_order_header o JOIN started s USING (customer_key)
GROUP BY s.first_order_year, year(o.order_date_key)

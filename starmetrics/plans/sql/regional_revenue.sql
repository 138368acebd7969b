SELECT customer_region, ship_year,
       CAST(sum(net_amount) AS DECIMAL(28,2)) AS revenue,
       CAST(count(DISTINCT order_header_id) AS BIGINT) AS orders,
       CAST(sum(net_amount) AS DOUBLE) / NULLIF(count(DISTINCT order_header_id), 0) AS aov
FROM star_rows WHERE ship_year = 1997
GROUP BY customer_region, ship_year
ORDER BY revenue DESC NULLS LAST, customer_region ASC NULLS FIRST

SELECT ship_year AS year, ship_quarter AS quarter, customer_region AS region, customer_nation AS nation,
       CAST(sum(net_amount) AS DECIMAL(28,2)) AS total_net_amount,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(count(DISTINCT order_header_id) AS BIGINT) AS order_count
FROM star_rows WHERE ship_year = 1997
GROUP BY ship_year, ship_quarter, customer_region, customer_nation
ORDER BY ship_quarter, total_net_amount DESC NULLS LAST, customer_region NULLS FIRST, customer_nation NULLS FIRST
LIMIT 20

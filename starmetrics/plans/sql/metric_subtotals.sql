SELECT CASE GROUPING(customer_region, customer_nation, ship_year)
         WHEN 0 THEN 'year' WHEN 1 THEN 'nation' WHEN 3 THEN 'region' ELSE 'total' END AS level,
       customer_region, customer_nation, ship_year,
       CAST(count(*) AS BIGINT) AS total_line_items,
       CAST(count(DISTINCT order_header_id) AS BIGINT) AS total_orders,
       CAST(sum(net_amount) AS DECIMAL(28,2)) AS total_net_amount,
       CAST(sum(net_amount) AS DOUBLE) / nullif(count(DISTINCT order_header_id), 0) AS average_order_value
FROM star_rows
GROUP BY GROUPING SETS ((customer_region, customer_nation, ship_year), (customer_region, customer_nation),
                        (customer_region), ())

SELECT customer_nation, supplier_nation,
       CAST(sum(net_amount) AS DECIMAL(28,2)) AS total_net_amount,
       CAST(count(*) AS BIGINT) AS total_line_items,
       CAST(count(DISTINCT order_header_id) AS BIGINT) AS total_orders
FROM star_rows GROUP BY customer_nation, supplier_nation

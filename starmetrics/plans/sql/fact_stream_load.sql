SELECT * FROM fact_order_line

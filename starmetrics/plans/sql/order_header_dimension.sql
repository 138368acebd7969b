SELECT * FROM dim_order_header

-- Select-list of all thirteen order measures over star_rows at the query's grain.
CAST(count(DISTINCT order_header_id) AS BIGINT) AS total_orders,
CAST(count(*) AS BIGINT) AS total_line_items,
CAST(sum(quantity) AS BIGINT) AS total_quantity,
CAST(sum(extended_amount) AS DECIMAL(28,2)) AS total_extended_amount,
CAST(sum(discount_amount) AS DECIMAL(28,2)) AS total_discount_amount,
CAST(sum(net_amount) AS DECIMAL(28,2)) AS total_net_amount,
CAST(sum(gross_revenue) AS DECIMAL(28,2)) AS total_gross_revenue,
CAST(sum(discount_rate) AS DOUBLE) / NULLIF(count(discount_rate), 0) AS average_discount_rate,
CAST(sum(tax_rate) AS DOUBLE) / NULLIF(count(tax_rate), 0) AS average_tax_rate,
CAST(sum(net_amount) AS DOUBLE) / NULLIF(count(DISTINCT order_header_id), 0) AS average_order_value,
CAST(count(*) AS DOUBLE) / NULLIF(count(DISTINCT order_header_id), 0) AS average_items_per_order,
CAST(sum(quantity) AS DOUBLE) / NULLIF(count(*), 0) AS average_quantity_per_line,
CAST(sum(discount_amount) AS DOUBLE) / NULLIF(CAST(sum(extended_amount) AS DOUBLE), 0) * 100
  AS discount_percentage

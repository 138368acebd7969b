SELECT market_segment,
       CAST(sum(net_amount) AS DOUBLE) / NULLIF(count(DISTINCT order_header_id), 0) AS average_order_value,
       CAST(sum(discount_amount) AS DOUBLE) / NULLIF(CAST(sum(extended_amount) AS DOUBLE), 0) * 100
         AS discount_percentage
FROM star_rows GROUP BY market_segment

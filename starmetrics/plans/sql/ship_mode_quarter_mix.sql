SELECT ship_mode, ship_year, ship_quarter, CAST(count(*) AS BIGINT) AS total_line_items,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM star_rows GROUP BY ship_mode, ship_year, ship_quarter

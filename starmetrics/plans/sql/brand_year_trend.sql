SELECT brand, ship_year, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(net_amount) AS DECIMAL(28,2)) AS total_net_amount
FROM star_rows GROUP BY brand, ship_year

, contents AS (SELECT DISTINCT order_header_id, brand FROM star_rows),
each_brand AS (SELECT brand, count(*) AS orders FROM contents GROUP BY brand)
SELECT a.brand AS brand_a, b.brand AS brand_b, CAST(count(*) AS BIGINT) AS orders_together,
       CAST(any_value(x.orders) AS BIGINT) AS orders_a, CAST(any_value(y.orders) AS BIGINT) AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_header_id) FROM contents)
         / (CAST(any_value(x.orders) AS DOUBLE) * any_value(y.orders)) AS lift
FROM contents a JOIN contents b ON a.order_header_id = b.order_header_id AND a.brand < b.brand
JOIN each_brand x ON x.brand = a.brand JOIN each_brand y ON y.brand = b.brand
GROUP BY a.brand, b.brand

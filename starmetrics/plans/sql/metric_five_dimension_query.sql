SELECT customer_region, ship_year, brand, supplier_region, order_status, {all_measures}
FROM star_rows GROUP BY customer_region, ship_year, brand, supplier_region, order_status

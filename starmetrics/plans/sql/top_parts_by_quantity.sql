SELECT p.part_key, min(p.part_name) AS part_name, min(p.brand) AS brand,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(f.net_amount) AS DECIMAL(28,2)) AS total_net_amount
FROM fact_order_line f JOIN dim_part p ON f.part_id = p.part_id
GROUP BY p.part_key
ORDER BY total_quantity DESC NULLS LAST, p.part_key ASC NULLS FIRST
LIMIT 20

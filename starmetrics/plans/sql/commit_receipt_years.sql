SELECT commit_year, receipt_year, CAST(count(*) AS BIGINT) AS total_line_items,
       CAST(sum(net_amount) AS DECIMAL(28,2)) AS total_net_amount
FROM star_rows GROUP BY commit_year, receipt_year

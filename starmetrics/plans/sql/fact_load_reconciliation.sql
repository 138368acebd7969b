SELECT o.outcome, CAST(coalesce(c.n, 0) AS BIGINT) AS line_records
FROM (VALUES ('unknown_order', 0), ('unknown_part', 1), ('unknown_supplier', 2),
             ('unknown_customer', 3), ('ship_date_outside_calendar', 4),
             ('commit_date_outside_calendar', 5), ('receipt_date_outside_calendar', 6),
             ('loaded', 7)) o(outcome, pos)
LEFT JOIN (SELECT outcome, count(*) AS n FROM line_outcomes GROUP BY outcome) c USING (outcome)
UNION ALL SELECT 'fact_rows', (SELECT CAST(count(*) AS BIGINT) FROM fact_order_line)

SELECT CAST(year(l_shipdate) AS INTEGER) AS ship_year, CAST(count(*) AS BIGINT) AS line_records,
       CAST(count(CASE WHEN date_diff('day', l_shipdate, CAST(l_ingest_ts AS DATE)) > 3 THEN 1 END) AS BIGINT)
         AS late_records,
       CAST(max(date_diff('day', l_shipdate, CAST(l_ingest_ts AS DATE))) AS INTEGER) AS max_delay_days
FROM src_lineitem GROUP BY 1

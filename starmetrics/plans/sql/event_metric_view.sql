SELECT event_type, CAST(ts AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS event_count,
       CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_users,
       sum(value) AS total_value,
       sum(value) / NULLIF(count(DISTINCT user_id), 0) AS value_per_user
FROM events GROUP BY event_type, CAST(ts AS DATE)

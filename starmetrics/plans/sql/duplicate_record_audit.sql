SELECT k.key_class, CAST(coalesce(c.line_keys, 0) AS BIGINT) AS line_keys,
       CAST(coalesce(c.records, 0) AS BIGINT) AS records,
       CAST(coalesce(c.surplus_records, 0) AS BIGINT) AS surplus_records
FROM (VALUES ('single'), ('repeated'), ('corrected')) k(key_class)
LEFT JOIN (
  SELECT CASE WHEN records = 1 THEN 'single' WHEN versions = 1 THEN 'repeated' ELSE 'corrected' END
           AS key_class,
         count(*) AS line_keys, sum(records) AS records, sum(records - 1) AS surplus_records
  FROM (SELECT l_orderkey, l_linenumber, count(*) AS versions, sum(copies) AS records
        FROM (SELECT *, count(*) AS copies FROM src_lineitem GROUP BY ALL)
        GROUP BY l_orderkey, l_linenumber)
  GROUP BY 1
) c USING (key_class)

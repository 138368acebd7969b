-- The order-line star over the raw sources, in DuckDB: calendar 1992-01-01 to
-- 1998-12-31, distinct dimension rows with ids ranked by business key then the
-- other columns (nulls first), and the fact through seven inner lookups.
WITH
dim_date AS (
  SELECT CAST(row_number() OVER (ORDER BY d) AS BIGINT) AS date_id,
         d AS date_key, d AS full_date,
         CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
         dayname(d) AS weekday_name, dayofweek(d) IN (0, 6) AS is_weekend
  FROM (SELECT CAST(range AS DATE) AS d
        FROM range(DATE '1992-01-01', DATE '1999-01-01', INTERVAL 1 DAY))
),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_key NULLS FIRST, customer_name NULLS FIRST,
           market_segment NULLS FIRST, phone NULLS FIRST, account_balance NULLS FIRST,
           nation NULLS FIRST, region NULLS FIRST) AS BIGINT) AS customer_id, *
  FROM (SELECT DISTINCT c.c_custkey AS customer_key, c.c_name AS customer_name,
               c.c_mktsegment AS market_segment, c.c_phone AS phone,
               c.c_acctbal AS account_balance, n.n_name AS nation, r.r_name AS region
        FROM src_customer c
        JOIN src_nation n ON c.c_nationkey = n.n_nationkey
        JOIN src_region r ON n.n_regionkey = r.r_regionkey)
),
dim_part AS (
  SELECT CAST(row_number() OVER (ORDER BY part_key NULLS FIRST, part_name NULLS FIRST,
           brand NULLS FIRST, part_type NULLS FIRST, part_size NULLS FIRST,
           container NULLS FIRST, retail_price NULLS FIRST) AS BIGINT) AS part_id, *
  FROM (SELECT DISTINCT p_partkey AS part_key, p_name AS part_name, p_brand AS brand,
               p_type AS part_type, p_size AS part_size, p_container AS container,
               p_retailprice AS retail_price
        FROM src_part)
),
dim_supplier AS (
  SELECT CAST(row_number() OVER (ORDER BY supplier_key NULLS FIRST, supplier_name NULLS FIRST,
           phone NULLS FIRST, account_balance NULLS FIRST, nation NULLS FIRST,
           region NULLS FIRST) AS BIGINT) AS supplier_id, *
  FROM (SELECT DISTINCT s.s_suppkey AS supplier_key, s.s_name AS supplier_name,
               s.s_phone AS phone, s.s_acctbal AS account_balance,
               n.n_name AS nation, r.r_name AS region
        FROM src_supplier s
        JOIN src_nation n ON s.s_nationkey = n.n_nationkey
        JOIN src_region r ON n.n_regionkey = r.r_regionkey)
),
dim_order_header AS (
  SELECT CAST(row_number() OVER (ORDER BY order_key NULLS FIRST, customer_key NULLS FIRST,
           order_status NULLS FIRST, order_amount NULLS FIRST, order_date_key NULLS FIRST,
           order_priority NULLS FIRST, clerk_name NULLS FIRST,
           ship_priority NULLS FIRST) AS BIGINT) AS order_header_id, *
  FROM (SELECT DISTINCT o_orderkey AS order_key, o_custkey AS customer_key,
               o_orderstatus AS order_status, o_totalprice AS order_amount,
               o_orderdate AS order_date_key, o_orderpriority AS order_priority,
               o_clerk AS clerk_name, o_shippriority AS ship_priority
        FROM src_orders)
),
fact_order_line AS (
  SELECT oh.order_header_id, l.l_linenumber AS line_number, p.part_id, s.supplier_id,
         c.customer_id,
         CAST(l.l_extendedprice AS DECIMAL(18,2)) AS extended_amount,
         CAST(l.l_discount AS DECIMAL(5,2)) AS discount_rate,
         CAST(l.l_extendedprice * (1 - l.l_discount) AS DECIMAL(18,2)) AS net_amount,
         CAST(l.l_tax AS DECIMAL(5,2)) AS tax_rate,
         CAST(l.l_extendedprice * l.l_discount AS DECIMAL(18,2)) AS discount_amount,
         CAST(l.l_extendedprice * (1 + l.l_tax - l.l_discount) AS DECIMAL(18,2)) AS gross_revenue,
         CAST(trunc(l.l_quantity) AS INTEGER) AS quantity,
         ds.date_id AS ship_date_id, dc.date_id AS commit_date_id, dr.date_id AS receipt_date_id,
         l.l_shipmode AS ship_mode
  FROM src_lineitem l
  JOIN dim_order_header oh ON l.l_orderkey = oh.order_key
  JOIN dim_part p ON l.l_partkey = p.part_key
  JOIN dim_supplier s ON l.l_suppkey = s.supplier_key
  JOIN dim_customer c ON oh.customer_key = c.customer_key
  JOIN dim_date ds ON l.l_shipdate = ds.date_key
  JOIN dim_date dc ON l.l_commitdate = dc.date_key
  JOIN dim_date dr ON l.l_receiptdate = dr.date_key
),
star_rows AS (
  SELECT f.*,
         c.customer_name, c.market_segment, c.nation AS customer_nation, c.region AS customer_region,
         sd.year AS ship_year, sd.quarter AS ship_quarter, sd.month AS ship_month,
         sd.date_key AS ship_date, sd.weekday_name AS ship_weekday, sd.is_weekend AS ship_is_weekend,
         cd.year AS commit_year, rd.year AS receipt_year,
         p.part_name, p.brand, p.part_type, p.part_size, p.container,
         s.supplier_name, s.nation AS supplier_nation, s.region AS supplier_region,
         oh.order_status, oh.order_priority, oh.clerk_name, oh.order_key
  FROM fact_order_line f
  LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
  LEFT JOIN dim_date sd ON f.ship_date_id = sd.date_id
  LEFT JOIN dim_date cd ON f.commit_date_id = cd.date_id
  LEFT JOIN dim_date rd ON f.receipt_date_id = rd.date_id
  LEFT JOIN dim_part p ON f.part_id = p.part_id
  LEFT JOIN dim_supplier s ON f.supplier_id = s.supplier_id
  LEFT JOIN dim_order_header oh ON f.order_header_id = oh.order_header_id
),
line_outcomes AS (
  SELECT l.l_orderkey, l.l_partkey, l.l_suppkey, l.l_linenumber, l.l_ingest_ts,
    CASE
      WHEN NOT EXISTS (SELECT 1 FROM dim_order_header oh WHERE oh.order_key = l.l_orderkey)
        THEN 'unknown_order'
      WHEN NOT EXISTS (SELECT 1 FROM dim_part p WHERE p.part_key = l.l_partkey)
        THEN 'unknown_part'
      WHEN NOT EXISTS (SELECT 1 FROM dim_supplier s WHERE s.supplier_key = l.l_suppkey)
        THEN 'unknown_supplier'
      WHEN NOT EXISTS (SELECT 1 FROM dim_order_header oh JOIN dim_customer c
                       ON oh.customer_key = c.customer_key WHERE oh.order_key = l.l_orderkey)
        THEN 'unknown_customer'
      WHEN NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = l.l_shipdate)
        THEN 'ship_date_outside_calendar'
      WHEN NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = l.l_commitdate)
        THEN 'commit_date_outside_calendar'
      WHEN NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = l.l_receiptdate)
        THEN 'receipt_date_outside_calendar'
      ELSE 'loaded'
    END AS outcome
  FROM src_lineitem l
)

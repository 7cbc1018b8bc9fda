WITH coded_users AS (
  SELECT DISTINCT users_clean.* REPLACE (ifnull(country_code, 'UNKNOWN') AS country)
  FROM users_clean LEFT JOIN country_aliases ON spelling = upper(trim(country, ' '))
), coded AS (
  SELECT count(*) AS users, count(*) FILTER (country = 'UNKNOWN') AS unplaced FROM coded_users
), unknown (table_name, unknown_countries) AS (
  SELECT 'orders_clean', count(*) FROM orders_clean WHERE country = 'UNKNOWN'
  UNION ALL SELECT 'users_clean', count(*) FROM users_clean WHERE country = 'UNKNOWN'
  UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer WHERE country = 'UNKNOWN'
  UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales WHERE country = 'UNKNOWN'
), runs AS (
  SELECT
    *,
    run_no > 1 AND table_name IN ('users_clean', 'dim_customer') AS is_coded,
    (table_name = 'dim_customer')::INTEGER AS placeholders
  FROM lake_summary LEFT JOIN unknown USING (table_name), coded, (VALUES (1), (2), (3)) AS n (run_no)
)
SELECT
  run_no,
  table_name,
  if(is_coded, users + placeholders, row_count) AS row_count,
  amount,
  if(is_coded, unplaced + placeholders, unknown_countries) AS unknown_countries,
  run_no = 1 OR run_no = 2 AND (is_coded OR table_name = 'fact_sales') AS rebuilt
FROM runs

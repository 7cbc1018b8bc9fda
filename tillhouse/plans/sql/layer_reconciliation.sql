WITH silver AS (
  SELECT 'all' AS scope, line_amount FROM orders_clean
  UNION ALL SELECT key_name, line_amount FROM orphan_lines
),
gold AS (
  SELECT 'all' AS scope, count(*) AS lines, round(sum(amount), 2)::DOUBLE AS revenue FROM sales
  UNION ALL SELECT key_name, line_count, revenue FROM unknown_member_impact
)
SELECT
  scope,
  count(line_amount) AS silver_lines,
  lines AS gold_lines,
  silver_lines - lines AS lost_lines,
  ifnull(round(sum(line_amount::DECIMAL(38, 8)), 2)::DOUBLE, 0) AS silver_amount,
  ifnull(revenue, 0) AS gold_amount
FROM gold LEFT JOIN silver USING (scope)
GROUP BY scope, lines, revenue

SELECT
  month_id // 100 AS year,
  month_id % 100 AS month,
  total::DOUBLE AS revenue,
  order_count,
  (total - previous)::DOUBLE AS revenue_change,
  if(round(previous, 2) = 0, NULL, round(100 * (total - previous) / previous, 1))
    AS revenue_change_pct
FROM (
  SELECT
    month_id,
    sum(amount) AS total,
    count(DISTINCT invoiceno) AS order_count,
    lag(total) OVER (ORDER BY month_id) AS previous
  FROM sales
  GROUP BY month_id
)
ORDER BY month_id

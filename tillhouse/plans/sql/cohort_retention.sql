WITH purchases AS (
  SELECT *, date_trunc('month', min(full_date) OVER (PARTITION BY customer_id)) AS cohort
  FROM sales
  WHERE is_purchase AND customer_id <> -1
)
SELECT
  strftime(cohort, '%Y%m')::INTEGER AS cohort_month,
  date_diff('month', cohort, full_date)::INTEGER AS months_since,
  count(DISTINCT customer_id) AS active_customers,
  round(sum(amount), 2)::DOUBLE AS revenue,
  cohort_size,
  active_customers / cohort_size AS retention
FROM purchases
JOIN (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY cohort)
  USING (cohort)
GROUP BY cohort_month, months_since, cohort_size

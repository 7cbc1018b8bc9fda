WITH visits AS (
  SELECT country, full_date, customer_id, sum(amount) AS amount FROM sales GROUP BY ALL
)
SELECT
  days.country,
  days.full_date,
  round(sum(amount) FILTER (visits.full_date = days.full_date), 2)::DOUBLE AS day_revenue,
  round(sum(amount), 2)::DOUBLE AS trailing_revenue,
  count(DISTINCT nullif(customer_id, -1)) AS trailing_customers
FROM (SELECT DISTINCT country, full_date FROM visits) AS days
JOIN visits
  ON visits.country = days.country
  AND visits.full_date BETWEEN days.full_date - INTERVAL 3 MONTH AND days.full_date
GROUP BY days.country, days.full_date

SELECT
  *,
  (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
    AS recency_score,
  (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER
    AS frequency_score,
  (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM (
  SELECT
    customer_id,
    (DATE '2026-06-30' - max(full_date))::INTEGER AS recency_days,
    count(DISTINCT invoiceno) AS order_count,
    round(sum(amount), 2)::DOUBLE AS revenue
  FROM sales
  WHERE customer_id <> -1 AND date_id BETWEEN 20250701 AND 20260630
  GROUP BY customer_id
)

SELECT
  month_id,
  count(*) AS row_count,
  sum(quantity)::BIGINT AS units,
  round(sum(amount), 2)::DOUBLE AS revenue
FROM sales
GROUP BY month_id

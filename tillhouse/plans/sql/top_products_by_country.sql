SELECT
  *,
  rank() OVER (PARTITION BY country, month_id ORDER BY revenue DESC)::INTEGER AS revenue_rank
FROM (
  SELECT
    country, month_id, product_id,
    round(sum(amount), 2)::DOUBLE AS revenue,
    sum(quantity)::BIGINT AS units
  FROM sales
  WHERE product_id <> -1
  GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY country, month_id ORDER BY revenue DESC, product_id) <= 10

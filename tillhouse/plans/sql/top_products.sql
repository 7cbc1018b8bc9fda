WITH totals AS (
  SELECT product_id, title, sum(amount) AS revenue, sum(quantity)::BIGINT AS quantity
  FROM sales JOIN dim_product USING (product_id)
  WHERE product_id <> -1
  GROUP BY ALL
),
earners AS (
  SELECT *, rank() OVER (ORDER BY round(revenue, 2) DESC)::INTEGER AS revenue_rank
  FROM totals
  QUALIFY row_number() OVER (ORDER BY round(revenue, 2) DESC, product_id, title) <= 10
),
sellers AS (
  SELECT *, rank() OVER (ORDER BY quantity DESC)::INTEGER AS quantity_rank
  FROM totals
  QUALIFY row_number() OVER (ORDER BY quantity DESC, product_id, title) <= 10
)
SELECT
  product_id, ifnull(earners.title, sellers.title) AS title,
  revenue_rank, earners.revenue::DOUBLE AS revenue, quantity_rank, sellers.quantity
FROM earners FULL JOIN sellers USING (product_id)
ORDER BY revenue_rank, quantity_rank, 1, 2

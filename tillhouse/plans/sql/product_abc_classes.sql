SELECT
  product_id,
  own::DOUBLE AS revenue,
  place,
  running / total AS cumulative_share,
  CASE
    WHEN 100 * (running - own) < 80 * total THEN 'A'
    WHEN 100 * (running - own) < 95 * total THEN 'B'
    ELSE 'C'
  END AS abc_class
FROM (
  SELECT
    *,
    row_number() OVER ranking AS place,
    sum(own) OVER ranking AS running,
    sum(own) OVER () AS total
  FROM (SELECT product_id, round(sum(amount), 2) AS own FROM sales GROUP BY product_id)
  WHERE product_id <> -1 AND own > 0
  WINDOW ranking AS (ORDER BY own DESC, product_id)
)

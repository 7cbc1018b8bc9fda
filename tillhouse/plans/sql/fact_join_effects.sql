WITH matched (key_name, amount, matches) AS (
  SELECT 'date_id', amount, (SELECT count(*) FROM dim_date WHERE date_id = sales.date_id) FROM sales
  UNION ALL
  SELECT
    'product_id', amount, (SELECT count(*) FROM dim_product WHERE product_id = sales.product_id)
  FROM sales
  UNION ALL
  SELECT
    'customer_id', amount, (SELECT count(*) FROM dim_customer WHERE customer_id = sales.customer_id)
  FROM sales
)
SELECT
  key_name,
  count(*) FILTER (matches = 0) AS lost_lines,
  ifnull(round(sum(amount) FILTER (matches = 0), 2), 0)::DOUBLE AS lost_revenue,
  ifnull(sum(matches - 1) FILTER (matches > 1), 0)::BIGINT AS added_lines,
  ifnull(round(sum(amount * (matches - 1)) FILTER (matches > 1), 2), 0)::DOUBLE AS added_revenue
FROM (VALUES ('date_id'), ('product_id'), ('customer_id')) AS keys (key_name)
LEFT JOIN matched USING (key_name)
GROUP BY key_name

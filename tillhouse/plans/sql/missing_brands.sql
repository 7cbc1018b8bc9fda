SELECT
  category,
  count(*) AS row_count,
  row_count - count(brand) AS missing_count,
  missing_count / row_count AS missing_share
FROM products_raw
GROUP BY category

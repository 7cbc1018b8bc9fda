SELECT
  CASE grouping(category, brand) WHEN 0 THEN 'brand' WHEN 1 THEN 'category' ELSE 'total' END
    AS grain,
  ifnull(category, 'ALL') AS category,
  ifnull(brand, 'ALL') AS brand,
  sum(quantity)::BIGINT AS units,
  round(sum(amount), 2)::DOUBLE AS revenue,
  count(DISTINCT invoiceno) AS order_count
FROM sales
JOIN (
  SELECT DISTINCT ON (product_id) product_id, ifnull(category, 'UNKNOWN') AS category, brand
  FROM dim_product
  ORDER BY 1, 2, 3
) AS labels USING (product_id)
GROUP BY ROLLUP (labels.category, labels.brand)
HAVING count(*) > 0

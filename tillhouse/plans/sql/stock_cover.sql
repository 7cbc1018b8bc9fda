SELECT
  id AS product_id,
  stock,
  ifnull(sum(quantity), 0)::BIGINT AS units,
  if(units > 0, if(stock < 0, 0, stock)::DOUBLE * 90 / units, NULL) AS days_of_cover
FROM (SELECT id, max(stock) AS stock FROM products_raw WHERE id <> -1 GROUP BY id)
LEFT JOIN sales ON product_id = id AND date_id BETWEEN 20260402 AND 20260630
GROUP BY id, stock

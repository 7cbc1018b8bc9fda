SELECT
  product_id,
  catalog_price,
  discounted_price,
  sum(quantity)::BIGINT AS units,
  sum(amount)::DOUBLE / units AS paid_price,
  if(catalog_price > 0, paid_price / catalog_price, NULL) AS price_ratio,
  sum(if(unit_price < discounted_price, quantity, 0))::BIGINT AS units_below_discount
FROM sales
JOIN (
  SELECT DISTINCT ON (product_id) product_id, catalog_price, discounted_price
  FROM dim_product
  ORDER BY product_id, catalog_price DESC, discounted_price DESC
) USING (product_id)
WHERE is_purchase AND product_id <> -1
GROUP BY product_id, catalog_price, discounted_price

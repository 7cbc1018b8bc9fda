SELECT *, if(unit_price > median_price, 'high', 'low') AS direction
FROM (
  SELECT *, quantile_disc(unit_price, 0.5) OVER (PARTITION BY product_id) AS median_price
  FROM orders_clean
  WHERE product_id IS NOT NULL AND unit_price > 0
)
WHERE unit_price NOT BETWEEN median_price / 4 AND median_price * 4

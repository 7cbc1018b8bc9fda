SELECT
  key_name,
  count(date_id) AS line_count,
  round(sum(amount), 2)::DOUBLE AS revenue,
  sum(quantity)::BIGINT AS units
FROM (VALUES ('product_id'), ('customer_id')) AS key_names (key_name)
LEFT JOIN sales ON if(key_name = 'product_id', product_id, customer_id) = -1
GROUP BY key_name

SELECT
  key_name,
  count(found) AS line_count,
  round(sum((units * unit_price)::DECIMAL(38, 8)), 2)::DOUBLE AS amount
FROM (VALUES ('product_id'), ('customer_id')) AS key_names (key_name)
LEFT JOIN raw_orphan_rows USING (key_name)
GROUP BY key_name

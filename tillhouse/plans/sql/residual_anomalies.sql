WITH layers AS (
  SELECT true AS is_raw, units, unit_price, invoice_date
  FROM typed_orders
  WHERE ingestion_date IS NOT NULL
  UNION ALL
  SELECT false, quantity, unit_price, invoice_date FROM orders_clean
)
SELECT
  rule_name, count(*) FILTER (is_raw) AS raw_count, count(*) FILTER (NOT is_raw) AS clean_count
FROM (VALUES ('zero_price'), ('sign_conflict'), ('null_date'), ('null_quantity'))
  AS rules (rule_name)
LEFT JOIN layers ON CASE rule_name
  WHEN 'zero_price' THEN unit_price = 0
  WHEN 'sign_conflict' THEN unit_price < 0 AND units > 0
  WHEN 'null_date' THEN invoice_date IS NULL
  ELSE units IS NULL
END
GROUP BY rule_name

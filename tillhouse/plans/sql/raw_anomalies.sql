SELECT
  rule_name,
  count(found) AS line_count,
  count(DISTINCT invoiceno) AS invoice_count,
  min(units) AS min_quantity,
  max(units) AS max_quantity
FROM (VALUES ('zero_price'), ('sign_conflict'), ('zero_quantity')) AS rules (rule_name)
LEFT JOIN (SELECT *, true AS found FROM typed_orders) ON CASE rule_name
  WHEN 'zero_price' THEN unit_price = 0
  WHEN 'sign_conflict' THEN unit_price < 0 AND units > 0
  ELSE units = 0
END
GROUP BY rule_name

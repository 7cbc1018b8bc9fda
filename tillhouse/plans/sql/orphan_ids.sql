SELECT
  key_name,
  missing_id,
  count(*) AS line_count,
  round(sum(line_amount::DECIMAL(38, 8)), 2)::DOUBLE AS amount,
  min(invoice_date) AS first_date,
  max(invoice_date) AS last_date
FROM orphan_lines
GROUP BY ALL

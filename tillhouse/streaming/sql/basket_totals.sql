SELECT
  country,
  invoiceno,
  count(*) AS line_count,
  round(sum(line_amount::DECIMAL(38, 8)), 2)::DOUBLE AS amount,
  min(invoice_date) AS first_date,
  max(invoice_date) AS last_date,
  bool_or(is_return IS TRUE) AS has_return
FROM orders_clean
GROUP BY ALL

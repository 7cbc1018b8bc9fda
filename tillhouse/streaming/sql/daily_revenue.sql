SELECT
  invoice_date,
  country,
  count(*) AS line_count,
  sum(quantity)::BIGINT AS units,
  round(sum(line_amount::DECIMAL(38, 8)), 2)::DOUBLE AS revenue
FROM orders_clean
GROUP BY ALL

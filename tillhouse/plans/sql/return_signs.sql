SELECT
  (invoiceno ^@ 'C') IS TRUE AS credit_note,
  quantity < 0 AS negative_quantity,
  unit_price < 0 AS negative_price,
  count(*) AS line_count,
  round(sum(line_amount::DECIMAL(38, 8)), 2)::DOUBLE AS amount
FROM orders_clean
WHERE is_return
GROUP BY ALL

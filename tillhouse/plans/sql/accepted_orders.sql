-- The usable rows as silver lines, repeats included, with the day each landed.
SELECT
  invoiceno,
  product_id,
  units AS quantity,
  unit_price,
  units * unit_price AS line_amount,
  customer_id,
  coalesce(country_code, 'UNKNOWN') AS country,
  units < 0 OR starts_with(invoiceno, 'C') AS is_return,
  invoice_date,
  ingestion_date
FROM typed_orders
LEFT JOIN country_aliases ON spelling = upper(trim(typed_orders.country, ' '))
WHERE reason IS NULL

SELECT
  ingestion_date,
  count(*) AS raw_rows,
  count(reason) AS rejected_rows,
  count(*) FILTER (reason IS NULL AND country_code IS NULL) AS unknown_country_rows,
  count(*) FILTER (reason IS NULL AND product.id IS NULL) AS orphan_product_rows,
  count(*) FILTER (reason IS NULL AND account.id IS NULL) AS orphan_customer_rows
FROM typed_orders
LEFT JOIN country_aliases ON spelling = upper(trim(country, ' '))
LEFT JOIN (SELECT DISTINCT id FROM products_raw) AS product ON product.id = product_id
LEFT JOIN (SELECT DISTINCT id FROM users_raw) AS account ON account.id = customer_id
WHERE ingestion_date IS NOT NULL
GROUP BY ingestion_date

SELECT field_name, spelling, count(*) AS row_count
FROM (
  SELECT 'orders_raw.country' AS field_name, country AS spelling FROM orders_raw
  UNION ALL SELECT 'users_raw.address.country', address.country FROM users_raw
  UNION ALL SELECT 'products_raw.category', category FROM products_raw
)
GROUP BY ALL

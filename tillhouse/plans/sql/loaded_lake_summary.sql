SELECT * FROM lake_summary
UNION ALL SELECT 'bronze_orders', count(*), NULL FROM orders_raw
UNION ALL SELECT 'bronze_products', count(*), NULL FROM products_raw
UNION ALL SELECT 'bronze_users', count(*), NULL FROM users_raw

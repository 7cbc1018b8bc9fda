SELECT
  'orders_clean' AS table_name,
  count(*) AS row_count,
  round(sum(line_amount::DECIMAL(38, 8)), 2)::DOUBLE AS amount
FROM orders_clean
UNION ALL SELECT 'products_clean', count(*), NULL FROM products_clean
UNION ALL SELECT 'users_clean', count(*), NULL FROM users_clean
UNION ALL SELECT 'dim_date', count(*), NULL FROM dim_date
UNION ALL SELECT 'dim_product', count(*), NULL FROM dim_product
UNION ALL SELECT 'dim_customer', count(*), NULL FROM dim_customer
UNION ALL SELECT 'fact_sales', count(*), round(sum(amount), 2)::DOUBLE FROM sales

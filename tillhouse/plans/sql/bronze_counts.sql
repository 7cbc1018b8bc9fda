SELECT 'bronze_orders' AS table_name, ingestion_date, count(*) AS row_count
FROM latest_orders
GROUP BY ingestion_date
UNION ALL SELECT 'bronze_products', 'none', count(*) FROM scanned_products
UNION ALL SELECT 'bronze_users', 'none', count(*) FROM scanned_users

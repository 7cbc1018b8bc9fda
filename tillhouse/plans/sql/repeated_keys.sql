SELECT table_name, key_value, count(*) AS row_count
FROM (
  SELECT 'dim_date' AS table_name, date_id::BIGINT AS key_value FROM dim_date
  UNION ALL SELECT 'dim_product', product_id FROM dim_product
  UNION ALL SELECT 'dim_customer', customer_id FROM dim_customer
)
GROUP BY ALL
HAVING row_count > 1

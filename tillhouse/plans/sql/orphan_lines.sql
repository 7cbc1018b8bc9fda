-- Silver lines once for each of their two ids that is null or absent from its feed.
SELECT 'product_id' AS key_name, product_id AS missing_id, line_amount, invoice_date
FROM orders_clean ANTI JOIN products_raw ON id = product_id
UNION ALL
SELECT 'customer_id', customer_id, line_amount, invoice_date
FROM orders_clean ANTI JOIN users_raw ON id = customer_id

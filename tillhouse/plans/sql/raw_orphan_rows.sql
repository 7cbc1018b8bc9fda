-- Raw rows once for each of their two ids that is null, unreadable or absent from its feed.
SELECT 'product_id' AS key_name, true AS found, typed_orders.*
FROM typed_orders ANTI JOIN products_raw ON id = product_id
UNION ALL
SELECT 'customer_id', true, typed_orders.*
FROM typed_orders ANTI JOIN users_raw ON id = customer_id

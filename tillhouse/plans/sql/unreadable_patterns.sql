WITH unread (column_name, value) AS (
  SELECT 'productid', productid FROM typed_orders WHERE product_id IS NULL
  UNION ALL SELECT 'quantity', quantity FROM typed_orders WHERE units IS NULL
  UNION ALL SELECT 'unitprice', unitprice FROM typed_orders WHERE unit_price IS NULL
  UNION ALL SELECT 'customerid', customerid FROM typed_orders WHERE customer_id IS NULL
  UNION ALL SELECT 'invoicedate', invoicedate FROM typed_orders WHERE invoice_date IS NULL
)
SELECT
  column_name,
  regexp_replace(regexp_replace(value, '\pL+', 'a', 'g'), '[0-9]', '9', 'g') AS pattern,
  count(*) AS row_count,
  min(value) AS example
FROM unread
WHERE trim(value, ' ') <> ''
GROUP BY ALL

WITH cells AS (
  SELECT 'orders_raw' AS table_name, * FROM orders_raw
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL SELECT 'products_raw', * FROM (SELECT COLUMNS(*)::VARCHAR FROM products_raw)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL SELECT 'users_raw', * FROM (SELECT COLUMNS(*)::VARCHAR FROM users_raw)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
columns AS (
  SELECT 'orders_raw' AS table_name, column_name FROM (DESCRIBE orders_raw)
  UNION ALL SELECT 'products_raw', column_name FROM (DESCRIBE products_raw)
  UNION ALL SELECT 'users_raw', column_name FROM (DESCRIBE users_raw)
),
readable AS (
  SELECT * FROM (
    SELECT
      count(product_id) AS productid, count(customer_id) AS customerid, count(units) AS quantity,
      count(unit_price) AS unitprice, count(invoice_date) AS invoicedate
    FROM typed_orders
  ) UNPIVOT (readable_count FOR column_name IN (COLUMNS(*)))
)
SELECT
  table_name,
  column_name,
  count(cells.column_name) AS row_count,
  row_count - count(cell) AS null_count,
  count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
  ifnull(row_count - null_count - blank_count - readable_count, 0) AS unreadable_count
FROM columns
LEFT JOIN cells USING (table_name, column_name)
LEFT JOIN readable USING (column_name)
GROUP BY table_name, column_name, readable_count

SELECT
  invoiceno,
  strftime(invoice_date, '%Y%m%d')::INTEGER AS date_id,
  ifnull(product.id, -1) AS product_id,
  ifnull(account.id, -1) AS customer_id,
  country, quantity, unit_price, line_amount, is_return
FROM orders_clean AS line
LEFT JOIN (SELECT DISTINCT id FROM products_raw) AS product ON product.id = line.product_id
LEFT JOIN (SELECT DISTINCT id FROM users_raw) AS account ON account.id = line.customer_id

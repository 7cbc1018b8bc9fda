WITH days AS (
  SELECT DISTINCT ingestion_date FROM orders_raw WHERE ingestion_date IS NOT NULL ORDER BY 1 DESC LIMIT 3
), silver AS (
  SELECT DISTINCT line.* REPLACE (days.ingestion_date AS ingestion_date)
  FROM accepted_orders AS line JOIN days ON line.ingestion_date <= days.ingestion_date
), gold AS (
  SELECT
    ingestion_date, invoiceno, invoice_date, country, quantity, unit_price, line_amount,
    ifnull(product.id, -1), ifnull(account.id, -1), count(*) AS merged
  FROM silver
  LEFT JOIN (SELECT DISTINCT id FROM products_raw) AS product ON product.id = product_id
  LEFT JOIN (SELECT DISTINCT id FROM users_raw) AS account ON account.id = customer_id
  GROUP BY ALL
)
SELECT
  ingestion_date,
  year(invoice_date)::INTEGER AS year,
  month(invoice_date)::INTEGER AS month,
  sum(line_amount::DECIMAL(38, 8))::DOUBLE AS revenue,
  count(DISTINCT invoiceno) AS order_count,
  sum(merged)::BIGINT AS silver_lines,
  count(*) AS fact_lines
FROM gold
GROUP BY ALL

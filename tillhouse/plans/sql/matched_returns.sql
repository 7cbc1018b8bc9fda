SELECT
  invoiceno, customer_id, product_id, quantity,
  back.full_date AS return_date,
  sale_invoiceno,
  sale.full_date AS sale_date,
  (back.full_date - sale.full_date)::INTEGER AS days_to_return
FROM (SELECT * FROM sales WHERE is_return AND customer_id <> -1 AND product_id <> -1) AS back
ASOF LEFT JOIN (
  SELECT customer_id, product_id, full_date, max(invoiceno) AS sale_invoiceno
  FROM sales
  WHERE is_purchase
  GROUP BY ALL
) AS sale USING (customer_id, product_id, full_date)

SELECT
  customer_id,
  round(sum(line_amount::DECIMAL(38, 8)), 2)::DOUBLE AS revenue,
  row_number() OVER (ORDER BY revenue DESC, customer_id)::INTEGER AS place
FROM orders_clean SEMI JOIN users_raw ON id = customer_id
WHERE customer_id <> -1
GROUP BY customer_id
QUALIFY place <= 5

SELECT
  product_id,
  sum(if(is_return, 0, quantity))::BIGINT AS sold_units,
  sum(if(is_return, abs(quantity::BIGINT), 0))::BIGINT AS returned_units,
  returned_units / nullif(sold_units, 0) AS return_rate,
  round(sum(amount), 2)::DOUBLE AS net_revenue
FROM sales
WHERE product_id <> -1
GROUP BY product_id

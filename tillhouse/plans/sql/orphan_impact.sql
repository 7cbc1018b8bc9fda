SELECT
  classes.category,
  count(*) AS line_count,
  sum(quantity)::BIGINT AS units,
  sum(amount)::DOUBLE AS revenue,
  if(
    round(sum(sum(amount)) OVER (), 2) = 0,
    NULL,
    round(100 * sum(amount) / sum(sum(amount)) OVER (), 1)
  ) AS revenue_pct
FROM sales
JOIN dim_customer USING (customer_id)
JOIN dim_product USING (product_id)
JOIN (
  VALUES
    (true, true, 'Client et produit absents'),
    (true, false, 'Client absent'),
    (false, true, 'Produit absent'),
    (false, false, 'Ligne valide')
) AS classes (no_customer, no_product, category)
  ON no_customer = (customer_id = -1) AND no_product = (product_id = -1)
GROUP BY classes.category
ORDER BY revenue DESC, 1

SELECT
  'revenue_by_country' AS report, country AS item, NULL::VARCHAR AS label, revenue AS amount,
  NULL::BIGINT AS tally
FROM revenue_by_country
UNION ALL SELECT 'top_products', product_id::VARCHAR, title, revenue, quantity FROM top_products
UNION ALL
SELECT 'monthly_trend', (year * 100 + month)::VARCHAR, NULL, revenue, order_count FROM monthly_trend
UNION ALL SELECT 'average_basket', country, NULL, avg_basket, NULL FROM average_basket
UNION ALL SELECT 'top_customers', customer_id::VARCHAR, lastname, revenue, NULL FROM top_customers
UNION ALL SELECT 'orphan_impact', category, NULL, revenue, line_count FROM orphan_impact

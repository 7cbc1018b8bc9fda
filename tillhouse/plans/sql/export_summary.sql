SELECT 'revenue_by_country' AS report, count(*) AS row_count, sum(revenue) AS amount
FROM revenue_by_country
UNION ALL SELECT 'top_products', count(*), sum(revenue) FROM top_products
UNION ALL SELECT 'monthly_trend', count(*), sum(revenue) FROM monthly_trend
UNION ALL SELECT 'average_basket', count(*), sum(avg_basket) FROM average_basket
UNION ALL SELECT 'top_customers', count(*), sum(revenue) FROM top_customers
UNION ALL SELECT 'orphan_impact', count(*), sum(revenue) FROM orphan_impact

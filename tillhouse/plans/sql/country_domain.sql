SELECT country, count(*) AS line_count FROM orders_clean GROUP BY ALL ORDER BY country

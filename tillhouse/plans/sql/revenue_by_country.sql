SELECT country, sum(amount)::DOUBLE AS revenue
FROM sales
WHERE full_date >= DATE '2026-06-30' - INTERVAL 3 MONTH
GROUP BY ROLLUP (country)
ORDER BY revenue DESC, country NULLS FIRST

SELECT country, avg(total)::DOUBLE AS avg_basket
FROM (SELECT country, invoiceno, sum(amount) AS total FROM sales GROUP BY ALL)
GROUP BY ALL
ORDER BY avg_basket DESC, country

SELECT customer_id, firstname, lastname, sum(amount)::DOUBLE AS revenue
FROM sales JOIN dim_customer USING (customer_id)
WHERE customer_id <> -1
GROUP BY ALL
ORDER BY round(sum(amount), 2) DESC, customer_id, firstname, lastname
LIMIT 5

SELECT DISTINCT invoiceno, product_id
FROM sales
WHERE is_purchase AND product_id <> -1 AND invoiceno <> ''

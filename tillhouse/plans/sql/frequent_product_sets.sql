WITH RECURSIVE holders AS (
  SELECT invoiceno, [product_id] AS products FROM basket_members
  UNION ALL
  SELECT invoiceno, list_append(products, product_id)
  FROM holders JOIN basket_members USING (invoiceno)
  WHERE product_id > products[-1]
  QUALIFY count(*) OVER (PARTITION BY products, product_id)
    >= (SELECT greatest(20, count(DISTINCT invoiceno) / 2000) FROM basket_members)
)
SELECT
  array_to_string(products, ',') AS product_ids,
  len(products)::INTEGER AS set_size,
  count(*) AS basket_count
FROM holders
WHERE len(products) > 1
GROUP BY products

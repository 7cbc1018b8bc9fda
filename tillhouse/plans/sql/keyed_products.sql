SELECT product_id, title, category, brand, catalog_price, discounted_price
FROM products_clean
WHERE product_id <> -1
QUALIFY 1 = row_number() OVER (
  PARTITION BY product_id
  ORDER BY catalog_price DESC, discounted_price DESC, title DESC, category DESC, brand DESC
)
UNION ALL
SELECT -1, 'Produit inconnu', 'UNKNOWN', 'UNKNOWN', NULL, NULL

SELECT DISTINCT * EXCLUDE (stock, width, height, depth) FROM products_clean
UNION ALL BY NAME
SELECT -1 AS product_id, 'Produit inconnu' AS title, 'UNKNOWN' AS category, 'UNKNOWN' AS brand

WITH snapshots AS (
  SELECT
    is_next, id AS product_id, title, category, ifnull(brand, 'UNKNOWN') AS known_brand, price,
    round(price * (1 - discountpercentage / 100) * 100) / 100 AS discounted_price
  FROM (SELECT false AS is_next, * FROM products_raw UNION ALL SELECT true, * FROM products_next)
  WHERE id <> -1
  QUALIFY 1 = row_number() OVER (
    PARTITION BY is_next, id
    ORDER BY price DESC, discounted_price DESC, title DESC, category DESC, known_brand DESC
  )
)
SELECT
  product_id, title, category, known_brand AS brand, price AS catalog_price, discounted_price,
  CASE
    WHEN count(*) OVER (PARTITION BY product_id) = 1 THEN if(is_next, 'inserted', 'retained')
    WHEN count(*) OVER same_values = 2 THEN 'unchanged'
    ELSE 'updated'
  END AS status
FROM snapshots
WINDOW same_values AS (
  PARTITION BY product_id, title, category, known_brand, price, discounted_price
)
QUALIFY is_next = max(is_next) OVER (PARTITION BY product_id)
UNION ALL BY NAME
SELECT
  -1 AS product_id, 'Produit inconnu' AS title, 'UNKNOWN' AS category, 'UNKNOWN' AS brand,
  'unchanged' AS status

SELECT DISTINCT
  id AS product_id, title, category, ifnull(brand, 'UNKNOWN') AS brand, price AS catalog_price,
  round(price * (1 - discountpercentage / 100) * 100) / 100 AS discounted_price,
  stock, dimensions.width, dimensions.height, dimensions.depth
FROM products_raw

SELECT
  count(*) AS row_count,
  count(*) FILTER (id IS NULL) AS null_ids,
  count(DISTINCT id) AS distinct_ids,
  count(DISTINCT id) FILTER (copies > 1) AS repeated_ids,
  count(*) FILTER (price IS NULL) AS null_prices,
  count(*) FILTER (price <= 0) AS bad_prices,
  count(*) FILTER (discountpercentage IS NULL) AS null_discounts,
  count(*) FILTER (discountpercentage NOT BETWEEN 0 AND 100) AS bad_discounts
FROM (SELECT *, count(*) OVER (PARTITION BY id) AS copies FROM products_raw)

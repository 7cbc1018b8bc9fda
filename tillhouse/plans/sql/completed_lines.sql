WITH invoices AS (
  SELECT
    invoiceno,
    list(DISTINCT country) FILTER (country <> 'UNKNOWN') AS countries,
    list(DISTINCT customer_id) FILTER (customer_id <> -1) AS customers
  FROM orders_clean
  WHERE invoiceno <> ''
  GROUP BY invoiceno
), marked AS (
  SELECT
    *,
    country = 'UNKNOWN' AND ifnull(len(countries), 0) = 1 AS country_filled,
    ifnull(customer_id, -1) = -1 AND ifnull(len(customers), 0) = 1 AS customer_filled
  FROM orders_clean LEFT JOIN invoices USING (invoiceno)
)
SELECT * EXCLUDE (countries, customers) REPLACE (
  if(country_filled, countries[1], country) AS country,
  if(customer_filled, customers[1], customer_id) AS customer_id
)
FROM marked

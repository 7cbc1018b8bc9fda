WITH repaired AS (
  SELECT
    *,
    regexp_replace(trim(quantity, ' '), '(\.0| pcs)$', '') AS units_text,
    regexp_replace(trim(unitprice, ' '), '€$', '') AS price_text,
    if(
      contains(invoicedate, '/'), split_part(trim(invoicedate, ' '), ' ', 1), trim(invoicedate, ' ')
    ) AS cut_date,
    if(regexp_matches(cut_date, '^\d{4}'), replace(cut_date, '/', '-'), cut_date) AS day_text
  FROM typed_orders
  WHERE reason <> 'no_ingestion_date'
), reread AS (
  SELECT
    invoiceno, product_id, customer_id, ifnull(country_code, 'UNKNOWN') AS code,
    try_cast(regexp_extract(units_text, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS count,
    try_cast(
      regexp_extract(price_text, '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1)
      AS DOUBLE
    ) AS price,
    if(
      contains(day_text, '/'),
      array_to_string(
        list_reverse(string_split(regexp_extract(day_text, '^\d\d?/\d\d?/\d{4}$'), '/')), '-'
      ),
      regexp_extract(left(day_text, 10), '^\d{4}-\d\d?-\d\d?$')
    ) AS year_first,
    if(starts_with(year_first, '0000'), NULL, try_cast(year_first AS DATE)) AS day
  FROM repaired LEFT JOIN country_aliases ON spelling = upper(trim(country, ' '))
), recovered AS (
  SELECT
    invoiceno, product_id, count AS quantity, price AS unit_price, count * price AS line_amount,
    customer_id, code AS country, count < 0 OR starts_with(invoiceno, 'C') AS is_return,
    day AS invoice_date
  FROM reread
  WHERE count IS NOT NULL AND day IS NOT NULL AND isfinite(price) AND price <> 0
    AND NOT (price < 0 AND count > 0)
)
SELECT * EXCLUDE (is_recovered), count(*) FILTER (is_recovered) AS source_rows,
  bool_and(is_recovered) AS is_new
FROM (SELECT *, true AS is_recovered FROM recovered UNION ALL SELECT *, false FROM orders_clean)
GROUP BY ALL
HAVING source_rows > 0

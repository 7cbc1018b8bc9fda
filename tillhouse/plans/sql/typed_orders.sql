-- Every raw order row with its values read, and the first rule that it breaks.
SELECT
  *,
  CASE
    WHEN ingestion_date IS NULL THEN 'no_ingestion_date'
    WHEN units IS NULL THEN 'null_quantity'
    WHEN unit_price IS NULL THEN 'null_price'
    WHEN unit_price = 0 THEN 'zero_price'
    WHEN invoice_date IS NULL THEN 'null_date'
    WHEN unit_price < 0 AND units > 0 THEN 'sign_conflict'
  END AS reason
FROM (
  SELECT
    *,
    try_cast(regexp_extract(productid, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS product_id,
    try_cast(regexp_extract(customerid, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS customer_id,
    try_cast(regexp_extract(quantity, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS units,
    try_cast(
      regexp_extract(unitprice, '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1)
      AS DOUBLE
    ) AS any_price,
    if(isfinite(any_price), any_price, NULL) AS unit_price,
    if(
      contains(invoicedate, '/'),
      array_to_string(
        list_reverse(string_split(regexp_extract(invoicedate, '^\d\d?/\d\d?/\d{4}$'), '/')), '-'
      ),
      regexp_extract(left(invoicedate, 10), '^\d{4}-\d\d?-\d\d?$')
    ) AS date_text,
    if(starts_with(date_text, '0000'), NULL, try_cast(date_text AS DATE)) AS invoice_date
  FROM orders_raw
)

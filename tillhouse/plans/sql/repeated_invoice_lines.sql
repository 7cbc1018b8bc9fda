SELECT
  invoiceno,
  productid,
  count(*) AS row_count,
  count(DISTINCT [quantity, invoicedate, unitprice, customerid, country]) AS version_count,
  CASE version_count WHEN 1 THEN 'exact' WHEN row_count THEN 'differing' ELSE 'mixed' END AS kind
FROM orders_raw
GROUP BY invoiceno, productid
HAVING row_count > 1

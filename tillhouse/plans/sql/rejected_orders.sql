SELECT
  invoiceno, productid, quantity, invoicedate, unitprice, customerid, country, ingestion_date,
  reason
FROM typed_orders
WHERE reason IS NOT NULL

SELECT
  CASE
    WHEN ifnull(trim(invoicedate, ' '), '') = '' THEN 'empty'
    WHEN invoice_date IS NULL THEN 'unreadable'
    WHEN contains(invoicedate, '/') THEN 'day_first'
    ELSE 'iso'
  END AS date_kind,
  count(*) AS line_count,
  min(invoice_date) AS first_date,
  max(invoice_date) AS last_date
FROM typed_orders
GROUP BY date_kind

SELECT
  ingestion_date,
  raw_rows,
  rejected_rows,
  count(invoice_date) AS new_lines,
  raw_rows - rejected_rows - new_lines AS repeated_rows,
  count(*) FILTER (ingestion_date::DATE - invoice_date > 1) AS late_lines
FROM (
  SELECT ingestion_date, count(*) AS raw_rows, count(reason) AS rejected_rows
  FROM typed_orders
  WHERE ingestion_date IS NOT NULL
  GROUP BY ingestion_date
)
LEFT JOIN merged_orders ON first_ingestion_date = ingestion_date
GROUP BY ingestion_date, raw_rows, rejected_rows

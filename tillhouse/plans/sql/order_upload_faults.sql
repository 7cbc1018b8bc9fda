SELECT
  ingestion_date,
  row_number() OVER (PARTITION BY ingestion_date ORDER BY uploaded_at)::INTEGER AS upload_no,
  uploaded_at < max(uploaded_at) OVER (PARTITION BY ingestion_date) AS superseded,
  count(*) FILTER (line_no = 1) AS file_count,
  count(*) FILTER (is_data) AS data_lines,
  count(*) - file_count - data_lines AS blank_lines,
  count(*) FILTER (is_data AND fields < 7) AS short_lines,
  count(*) FILTER (is_data AND fields > 7) AS overlong_lines,
  count(*) FILTER (
    is_data AND line_text = 'InvoiceNo,ProductID,Quantity,InvoiceDate,UnitPrice,CustomerID,Country'
  ) AS repeated_headers
FROM (
  SELECT
    *,
    line_no <> 1 AND trim(line_text, ' ') <> '' AS is_data,
    len(string_split(line_text, ',')) AS fields
  FROM order_file_lines
)
GROUP BY ingestion_date, uploaded_at

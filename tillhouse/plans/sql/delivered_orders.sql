-- Every delivered data line split into fields, and whether its upload is its day's latest.
SELECT
  split_part(line_text, ',', 1) AS invoiceno,
  split_part(line_text, ',', 2) AS productid,
  split_part(line_text, ',', 3) AS quantity,
  split_part(line_text, ',', 4) AS invoicedate,
  split_part(line_text, ',', 5) AS unitprice,
  split_part(line_text, ',', 6) AS customerid,
  split_part(line_text, ',', 7) AS country,
  ingestion_date,
  line_text,
  uploaded_at = max(uploaded_at) OVER (PARTITION BY ingestion_date) AS is_latest
FROM order_file_lines
QUALIFY line_no <> 1 AND trim(line_text, ' ') <> ''

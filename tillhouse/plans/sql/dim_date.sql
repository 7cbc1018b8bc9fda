SELECT
  strftime(full_date, '%Y%m%d')::INTEGER AS date_id,
  full_date,
  year(full_date)::INTEGER AS year,
  month(full_date)::INTEGER AS month,
  monthname(full_date) AS month_name,
  day(full_date)::INTEGER AS day,
  quarter(full_date)::INTEGER AS quarter
FROM (SELECT DISTINCT invoice_date AS full_date FROM orders_clean)

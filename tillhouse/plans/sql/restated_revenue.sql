SELECT
  strftime(invoice_date, '%Y%m')::INTEGER AS month_id,
  country,
  count(*) FILTER (in_time) AS previous_lines,
  count(*) AS line_count,
  round(sum(if(in_time, amount, 0)), 2)::DOUBLE AS previous_revenue,
  round(sum(amount), 2)::DOUBLE AS revenue,
  CASE previous_lines WHEN 0 THEN 'new' WHEN line_count THEN 'unchanged' ELSE 'restated' END
    AS status
FROM (
  SELECT *, line_amount::DECIMAL(38, 8) AS amount, first_ingestion_date <= '2026-06-01' AS in_time
  FROM merged_orders
)
GROUP BY month_id, country

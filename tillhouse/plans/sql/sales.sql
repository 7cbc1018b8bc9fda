-- The fact with an exactly summable amount and the terms that the analyses share.
SELECT
  *,
  line_amount::DECIMAL(38, 8) AS amount,
  date_id // 100 AS month_id,
  make_date(date_id // 10000, date_id // 100 % 100, date_id % 100) AS full_date,
  quantity > 0 AND is_return IS NOT TRUE AS is_purchase
FROM fact_sales

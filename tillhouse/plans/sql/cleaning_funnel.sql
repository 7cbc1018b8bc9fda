WITH steps (step_name, step) AS (
  VALUES
    ('landed', 0), ('no_ingestion_date', 1), ('null_quantity', 2), ('null_price', 3),
    ('zero_price', 4), ('null_date', 5), ('sign_conflict', 6), ('repeated_line', 7),
    ('merged_orphan', 8)
),
survivors (step, kept, amount) AS (
  SELECT unnest(range(ifnull(step, 7))), true, units * unit_price
  FROM typed_orders LEFT JOIN steps ON step_name = reason
  UNION ALL SELECT 7, true, line_amount FROM orders_clean
  UNION ALL SELECT 8, true, line_amount FROM fact_sales
)
SELECT
  step_name,
  steps.step,
  count(kept) AS rows_left,
  ifnull(round(sum(amount::DECIMAL(38, 8)), 2), 0)::DOUBLE AS amount_left,
  ifnull(lag(rows_left) OVER (ORDER BY steps.step) - rows_left, 0) AS rows_dropped
FROM steps LEFT JOIN survivors ON survivors.step = steps.step
GROUP BY step_name, steps.step
ORDER BY steps.step

SELECT key_name, rule_name, orphan_lines, rejected_lines
FROM (
  SELECT
    key_name,
    count(found) AS orphan_lines,
    count(found) FILTER (ingestion_date IS NULL) AS no_ingestion_date,
    count(found) FILTER (units IS NULL) AS null_quantity,
    count(found) FILTER (unit_price IS NULL) AS null_price,
    count(found) FILTER (unit_price = 0) AS zero_price,
    count(found) FILTER (invoice_date IS NULL) AS null_date,
    count(found) FILTER (unit_price < 0 AND units > 0) AS sign_conflict,
    count(reason) AS "any"
  FROM (VALUES ('product_id'), ('customer_id')) AS key_names (key_name)
  LEFT JOIN raw_orphan_rows USING (key_name)
  GROUP BY key_name
) UNPIVOT (rejected_lines FOR rule_name IN (COLUMNS(* EXCLUDE (key_name, orphan_lines))))

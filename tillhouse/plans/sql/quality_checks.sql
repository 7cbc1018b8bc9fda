WITH measures (check_name, measured, must_be_zero) AS (
  SELECT 'raw_rows', count(ingestion_date)::DOUBLE, false FROM orders_raw
  UNION ALL SELECT 'clean_rows', count(*), false FROM orders_clean
  UNION ALL SELECT rule_name, clean_count, true FROM residual_anomalies
  UNION ALL SELECT 'unflagged_returns', count(*) FILTER (invoiceno ^@ 'C' AND NOT is_return), true
    FROM orders_clean
  UNION ALL SELECT 'countries', count(*), false FROM country_domain
  UNION ALL SELECT 'orphan_products', count(*) FILTER (key_name = 'product_id'), false
    FROM orphan_lines
  UNION ALL SELECT 'orphan_customers', count(*) FILTER (key_name = 'customer_id'), false
    FROM orphan_lines
  UNION ALL SELECT 'unknown_' || replace(key_name, '_id', '_lines'), line_count, false
    FROM unknown_member_impact
  UNION ALL SELECT 'total_revenue', round(sum(amount), 2)::DOUBLE, false FROM sales
  UNION ALL SELECT 'duplicate_' || subject || '_keys', count(row_count), true
    FROM (VALUES ('date'), ('product'), ('customer')) AS subjects (subject)
    LEFT JOIN repeated_keys ON table_name = 'dim_' || subject
    GROUP BY subject
)
SELECT check_name, measured, if(must_be_zero, measured = 0, NULL) AS passed FROM measures

SELECT
  * EXCLUDE (ingestion_date),
  min(ingestion_date) AS first_ingestion_date,
  max(ingestion_date) AS last_ingestion_date
FROM accepted_orders
GROUP BY ALL

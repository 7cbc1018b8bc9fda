SELECT DISTINCT * EXCLUDE (ingestion_date) FROM accepted_orders

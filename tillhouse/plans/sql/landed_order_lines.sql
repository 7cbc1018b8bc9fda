SELECT ingestion_date, line_text FROM delivered_orders WHERE is_latest

SELECT * EXCLUDE (line_text, is_latest) FROM delivered_orders WHERE is_latest

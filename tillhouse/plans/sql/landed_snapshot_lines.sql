SELECT feed, line_text
FROM (
  SELECT 'products' AS feed, * FROM product_file_lines
  UNION ALL SELECT 'users', * FROM user_file_lines
)
QUALIFY uploaded_at = max(uploaded_at) OVER (PARTITION BY feed) AND trim(line_text, ' ') <> ''

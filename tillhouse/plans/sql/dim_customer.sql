SELECT * FROM users_clean
UNION ALL BY NAME
SELECT
  -1 AS customer_id, 'Client' AS firstname, 'Inconnu' AS lastname, 'UNKNOWN' AS email,
  'UNKNOWN' AS city, 'UNKNOWN' AS country, 'UNKNOWN' AS company_name

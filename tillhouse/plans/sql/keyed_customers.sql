SELECT *, count(*) OVER (PARTITION BY customer_id) AS version_count
FROM users_clean
WHERE customer_id <> -1
QUALIFY 1 = row_number() OVER (
  PARTITION BY customer_id
  ORDER BY lastname DESC, firstname DESC, email DESC, city DESC, country DESC, company_name DESC
)
UNION ALL
SELECT -1, 'Client', 'Inconnu', 'UNKNOWN', 'UNKNOWN', 'UNKNOWN', 'UNKNOWN', 1

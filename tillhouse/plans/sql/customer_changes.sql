WITH next_dimension AS (
  SELECT
    id AS customer_id, firstname, lastname, email, address.city, address.country,
    company.name AS company_name
  FROM users_next
  UNION
  SELECT * FROM dim_customer WHERE (customer_id, firstname, lastname) = (-1, 'Client', 'Inconnu')
)
SELECT
  *,
  if(customer_id IN (SELECT customer_id FROM dim_customer), 'update_after', 'insert') AS change_kind
FROM (SELECT * FROM next_dimension EXCEPT SELECT * FROM dim_customer)
UNION ALL
SELECT *, if(customer_id IN (SELECT customer_id FROM next_dimension), 'update_before', 'delete')
FROM (SELECT * FROM dim_customer EXCEPT SELECT * FROM next_dimension)

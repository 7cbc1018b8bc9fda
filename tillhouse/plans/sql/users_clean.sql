SELECT DISTINCT
  id AS customer_id, firstname, lastname, email, address.city, address.country,
  company.name AS company_name
FROM users_raw

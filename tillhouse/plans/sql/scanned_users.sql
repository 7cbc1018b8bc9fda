SELECT unnest(from_json(folded, replace('{
  "id": "BIGINT", "firstname": "VARCHAR", "lastname": "VARCHAR", "age": "INTEGER",
  "gender": "VARCHAR", "email": "VARCHAR", "phone": "VARCHAR", "username": "VARCHAR",
  "address": ADDRESS, "university": "VARCHAR",
  "company": {"department": "VARCHAR", "name": "VARCHAR", "title": "VARCHAR", "address": ADDRESS},
  "role": "VARCHAR"
}', 'ADDRESS', '{
  "address": "VARCHAR", "city": "VARCHAR", "state": "VARCHAR", "statecode": "VARCHAR",
  "postalcode": "VARCHAR", "coordinates": {"lat": "DOUBLE", "lng": "DOUBLE"}, "country": "VARCHAR"
}')))
FROM snapshot_objects
WHERE feed = 'users'

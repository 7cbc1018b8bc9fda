SELECT unnest(from_json(folded, '{
  "id": "BIGINT", "title": "VARCHAR", "description": "VARCHAR", "category": "VARCHAR",
  "price": "DOUBLE", "discountpercentage": "DOUBLE", "rating": "DOUBLE", "stock": "INTEGER",
  "tags": ["VARCHAR"], "brand": "VARCHAR", "sku": "VARCHAR", "weight": "DOUBLE",
  "dimensions": {"width": "DOUBLE", "height": "DOUBLE", "depth": "DOUBLE"},
  "warrantyinformation": "VARCHAR", "shippinginformation": "VARCHAR",
  "availabilitystatus": "VARCHAR", "minimumorderquantity": "INTEGER"
}'))
FROM snapshot_objects
WHERE feed = 'products'

SELECT * FROM quality_checks WHERE check_name = 'orphan_products'

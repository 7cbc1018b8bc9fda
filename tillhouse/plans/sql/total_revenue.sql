SELECT * FROM quality_checks WHERE check_name = 'total_revenue'

SELECT * FROM quality_checks WHERE check_name IN ('raw_rows', 'clean_rows')

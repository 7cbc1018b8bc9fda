SELECT * FROM quality_checks WHERE check_name = 'unflagged_returns'

SELECT * FROM raw_matches ORDER BY line_no LIMIT 5

-- Position, name and type of the 49 delivered columns.
SELECT (row_number() OVER ())::INT AS position, column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                        ELSE lower(column_type) END AS data_type
FROM (DESCRIBE SELECT * EXCLUDE (line_no) FROM raw_matches)

-- Every value of the delivered columns as text, with its column's position and type.
-- uses: raw_values, raw_columns
SELECT * REPLACE (if(data_type = 'double' AND value = '-0.0', '0.0', value) AS value),
       if(data_type = 'string', NULL, TRY_CAST(value AS DOUBLE)) AS number
FROM (UNPIVOT (SELECT COLUMNS(* EXCLUDE (line_no))::VARCHAR FROM raw_values)
      ON COLUMNS(*) INTO NAME column_name VALUE value)
JOIN raw_columns USING (column_name)

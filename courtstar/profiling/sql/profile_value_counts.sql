-- uses: raw_cells
SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, number, value)
           AS position,
       if(data_type = 'double', NULL, value) AS value_text,
       if(data_type = 'double', number, NULL) AS value_number,
       count(*) AS row_count
FROM raw_cells
GROUP BY column_name, data_type, value, number

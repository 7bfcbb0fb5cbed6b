-- uses: raw_cells, raw_columns
SELECT c.column_name, count(number) AS value_count, min(number) AS min_value,
       quantile_cont(number, 0.25) AS q1, median(number) AS median,
       quantile_cont(number, 0.75) AS q3, max(number) AS max_value, avg(number) AS mean_value
FROM raw_columns c
LEFT JOIN raw_cells v ON v.column_name = c.column_name AND isfinite(number)
WHERE c.data_type IN ('int', 'double') AND c.column_name <> 'tourney_date'
GROUP BY ALL

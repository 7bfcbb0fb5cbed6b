-- uses: raw_cells, raw_columns
WITH figures AS (
    SELECT column_name, count(*) AS filled, count(DISTINCT value) AS different
    FROM raw_cells GROUP BY ALL
)
SELECT column_name, position, data_type, (SELECT count(*) FROM raw_matches) AS row_count,
       (SELECT count(*) FROM raw_matches) - coalesce(filled, 0) AS null_count,
       coalesce(different, 0) AS distinct_count
FROM raw_columns LEFT JOIN figures USING (column_name)

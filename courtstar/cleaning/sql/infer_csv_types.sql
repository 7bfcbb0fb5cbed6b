-- uses: line_fields, raw_columns
WITH cells AS (
    SELECT *, regexp_full_match(field, '-?[0-9]+') AS is_whole,
           regexp_full_match(field, '-?[0-9]+\.[0-9]+') AS is_decimal
    FROM (SELECT unnest(fields) AS field, generate_subscripts(fields, 1) AS position
          FROM line_fields)
)
SELECT position::INT AS position, column_name, count(field) AS filled_count,
       count(*) FILTER (is_whole) AS whole_count, count(*) FILTER (is_decimal) AS decimal_count,
       CASE WHEN filled_count = 0 OR whole_count + decimal_count < filled_count THEN 'string'
            WHEN decimal_count > 0 OR count(TRY_CAST(field AS BIGINT)) < filled_count THEN 'double'
            WHEN count(TRY_CAST(field AS INT)) < filled_count THEN 'bigint'
            ELSE 'int' END AS inferred_type
FROM raw_columns LEFT JOIN cells USING (position)
GROUP BY 1, 2

WITH cells AS (
    FROM (SELECT line_no, COLUMNS(* EXCLUDE (line_no))::VARCHAR FROM raw_matches)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
),
limits(column_name, max_length) AS (
    VALUES ('tourney_name', 100), ('winner_name', 100), ('loser_name', 100), ('score', 100),
           ('surface', 20), ('round', 20), ('tourney_level', 10), ('winner_entry', 10),
           ('loser_entry', 10), ('winner_hand', 5), ('loser_hand', 5)
)
SELECT line_no, column_name, 'too_long' AS rule, length(value)::INT AS actual_length, max_length
FROM cells JOIN limits USING (column_name)
WHERE length(value) > max_length
UNION ALL
SELECT line_no, column_name, 'required', NULL, NULL
FROM cells
WHERE value IS NULL AND regexp_full_match(column_name, '(tourney|winner|loser)_(id|name)')

-- One row per player in a match of either source, with natural keys.
-- uses: fact_rows_relational, fact_rows_wide
SELECT * FROM fact_rows_relational UNION ALL BY NAME SELECT * FROM fact_rows_wide

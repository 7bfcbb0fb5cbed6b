-- uses: player_records
WITH attributes AS (
    FROM (SELECT player_id, line_no, name, hand, height::VARCHAR AS height, country_name AS country
          FROM player_records)
    UNPIVOT INCLUDE NULLS (value FOR attribute IN (name, hand, height, country))
)
SELECT player_id, attribute, file.value AS file_value, db.value AS db_value, count(*) AS appearances
FROM attributes file JOIN attributes db USING (player_id, attribute)
WHERE file.line_no IS NOT NULL AND db.line_no IS NULL AND file.value IS DISTINCT FROM db.value
GROUP BY ALL

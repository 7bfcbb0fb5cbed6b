-- Numbering leaves no null and no repeated key, so only lengths can break a rule.
-- uses: text_limits, dim_country, dim_player, dim_tournament, dim_match_info
WITH members AS (
    SELECT 'dim_country' AS table_name, * FROM dim_country
    UNION ALL BY NAME SELECT 'dim_player' AS table_name, * FROM dim_player
    UNION ALL BY NAME SELECT 'dim_tournament' AS table_name, * FROM dim_tournament
    UNION ALL BY NAME SELECT 'dim_match_info' AS table_name, * FROM dim_match_info
)
SELECT table_name, column_name, 'too_long' AS rule, count(*) AS refused_rows
FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM members)
      ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE text)
JOIN text_limits
    ON kind = if((table_name, column_name) = ('dim_country', 'name'), 'country_name', column_name)
WHERE length(text) > max_length
GROUP BY ALL

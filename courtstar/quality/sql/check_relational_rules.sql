-- Normalising leaves no null and no repeated key, so only lengths can break a rule.
-- uses: text_limits, normalize_tournament, normalize_player, normalize_match
-- uses: normalize_player_stats
WITH texts AS (
    SELECT 'country' AS table_name, name, region FROM normalize_country
    UNION ALL BY NAME
    SELECT 'tournament' AS table_name, name, surface, level, city FROM normalize_tournament
    UNION ALL BY NAME
    SELECT 'player' AS table_name, name, hand FROM normalize_player
    UNION ALL BY NAME
    SELECT 'match' AS table_name, score, round FROM normalize_match
    UNION ALL BY NAME
    SELECT 'player_match_stats' AS table_name, seed, entry FROM normalize_player_stats
)
SELECT table_name, column_name, 'too_long' AS rule, count(*) AS refused_rows
FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE text)
JOIN text_limits
    ON kind = if((table_name, column_name) = ('country', 'name'), 'country_name', column_name)
WHERE length(text) > max_length
GROUP BY ALL

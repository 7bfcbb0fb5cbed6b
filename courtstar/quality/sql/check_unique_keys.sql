SELECT rule, key_value, count(*) AS occurrences
FROM (SELECT 'country_name' AS rule, lower(trim(name, ' ')) AS key_value FROM db_country
      UNION ALL SELECT 'db_match_number', tournament_fk || '|' || match_num FROM db_match
      UNION ALL SELECT 'stats_player', match_fk || '|' || player_fk FROM db_player_stats
      UNION ALL SELECT 'file_match_number', tourney_id || '|' || match_num FROM processed_matches
      UNION ALL SELECT 'file_tournament_id', tourney_id::VARCHAR
                FROM (SELECT DISTINCT COLUMNS('^tourney_'), surface, draw_size
                      FROM processed_matches))
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1

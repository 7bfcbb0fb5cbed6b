-- uses: strict_statistics
SELECT *, row_count AS max_key
FROM (SELECT 'dim_player' AS table_name, count(*) AS row_count FROM db_player
      UNION ALL SELECT 'dim_tournament', count(*) FROM db_tournament
      UNION ALL SELECT 'dim_country', count(*) FROM db_country
      UNION ALL SELECT 'dim_date', count(DISTINCT start_date) FROM db_tournament
      UNION ALL SELECT 'dim_match_info', count(DISTINCT (score, best_of, round, seed, entry, rank))
                FROM db_player_stats JOIN db_match m ON m.id = match_fk
      UNION ALL SELECT 'fact_player_match', count(*) FROM strict_statistics)

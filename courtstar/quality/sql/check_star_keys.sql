-- uses: keyed_appearances
WITH links(key_column, dimension_name) AS (
    VALUES ('date_tk', 'dim_date'), ('player_tk', 'dim_player'),
           ('opponent_player_tk', 'dim_player'), ('tournament_tk', 'dim_tournament'),
           ('country_tk', 'dim_country'), ('match_info_tk', 'dim_match_info')
),
offered AS (
    SELECT key_column, tk, 1 AS members
    FROM (SELECT 'dim_date' AS dimension_name, date_tk AS tk FROM dim_date
          UNION ALL SELECT 'dim_player', player_tk FROM dim_player
          UNION ALL SELECT 'dim_tournament', tournament_tk FROM dim_tournament
          UNION ALL SELECT 'dim_country', country_tk FROM dim_country
          UNION ALL SELECT 'dim_match_info', match_info_tk FROM dim_match_info)
    JOIN links USING (dimension_name)
),
used AS (
    SELECT key_column, tk, count(*) AS facts
    FROM (SELECT COLUMNS('_tk$') FROM keyed_appearances)
    UNPIVOT INCLUDE NULLS (tk FOR key_column IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT key_column, dimension_name, count(members) AS dimension_rows,
       coalesce(sum(facts), 0)::BIGINT AS fact_rows,
       coalesce(sum(facts) FILTER (tk IS NULL), 0)::BIGINT AS null_keys,
       coalesce(sum(facts) FILTER (tk IS NOT NULL AND members IS NULL), 0)::BIGINT AS orphan_keys,
       count(members) FILTER (facts IS NULL) AS unused_rows
FROM links LEFT JOIN (FROM offered FULL JOIN used USING (key_column, tk)) USING (key_column)
GROUP BY ALL

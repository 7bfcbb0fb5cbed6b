WITH links(child_table, child_column, parent_table) AS (
    VALUES ('db_tournament', 'country_fk', 'db_country'), ('db_player', 'country_fk', 'db_country'),
           ('db_match', 'tournament_fk', 'db_tournament'), ('db_match', 'winner_fk', 'db_player'),
           ('db_match', 'loser_fk', 'db_player'), ('db_player_stats', 'match_fk', 'db_match'),
           ('db_player_stats', 'player_fk', 'db_player')
),
children(child_table, child_column, child_id, value) AS (
    SELECT 'db_tournament', 'country_fk', id, country_fk FROM db_tournament
    UNION ALL SELECT 'db_player', 'country_fk', id, country_fk FROM db_player
    UNION ALL SELECT 'db_match', 'tournament_fk', id, tournament_fk FROM db_match
    UNION ALL SELECT 'db_match', 'winner_fk', id, winner_fk FROM db_match
    UNION ALL SELECT 'db_match', 'loser_fk', id, loser_fk FROM db_match
    UNION ALL SELECT 'db_player_stats', 'match_fk', id, match_fk FROM db_player_stats
    UNION ALL SELECT 'db_player_stats', 'player_fk', id, player_fk FROM db_player_stats
),
parents(parent, id) AS (
    SELECT 'db_country', id FROM db_country
    UNION ALL SELECT 'db_tournament', id FROM db_tournament
    UNION ALL SELECT 'db_player', id FROM db_player
    UNION ALL SELECT 'db_match', id FROM db_match
)
SELECT child_table, child_column, parent_table, count(child_id) AS child_rows,
       count(child_id) - count(value) AS null_rows,
       count(value) FILTER (id IS NULL) AS orphan_rows,
       count(DISTINCT value) FILTER (id IS NULL) AS orphan_keys
FROM links
LEFT JOIN children USING (child_table, child_column)
LEFT JOIN parents ON parent = parent_table AND id = value
GROUP BY ALL

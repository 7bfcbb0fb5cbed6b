WITH counted AS (
    SELECT m.id AS match_id, winner_fk, loser_fk, count(s.id) AS stats_rows,
           count(*) FILTER (is_winner = 1) AS winner_rows,
           count(*) FILTER (is_winner = 0) AS loser_rows,
           count(*) FILTER (player_fk = if(is_winner = 1, winner_fk, loser_fk)) AS right_players
    FROM db_match m LEFT JOIN db_player_stats s ON s.match_fk = m.id
    GROUP BY ALL
)
SELECT match_id,
       CASE WHEN stats_rows = 0 THEN 'no_stats'
            WHEN stats_rows <> 2 THEN 'row_count'
            WHEN winner_rows <> 1 OR loser_rows <> 1 THEN 'roles'
            WHEN right_players <> 2 THEN 'players'
            WHEN winner_fk = loser_fk THEN 'self_match' END AS problem,
       stats_rows, winner_rows, loser_rows
FROM counted
WHERE problem IS NOT NULL

-- uses: all_matches
WITH RECURSIVE wins AS (
    SELECT tournament_fk AS tournament_id, winner_fk, loser_fk, round FROM all_matches
    WHERE tournament_fk IS NOT NULL AND winner_fk IS NOT NULL AND loser_fk IS NOT NULL
),
entrants AS (SELECT DISTINCT tournament_id, unnest([winner_fk, loser_fk]) AS player_id FROM wins),
sizes AS (SELECT tournament_id, count(*) AS size FROM entrants GROUP BY ALL),
reached(tournament_id, player_id, steps) AS (
    SELECT tournament_id, winner_fk, 0 FROM wins WHERE trim(round, ' ') = 'F'
    UNION
    SELECT tournament_id, loser_fk, steps + 1
    FROM reached JOIN wins USING (tournament_id) JOIN sizes USING (tournament_id)
    WHERE winner_fk = player_id AND steps < size
)
SELECT tournament_id, player_id, min(steps) AS distance
FROM entrants LEFT JOIN reached USING (tournament_id, player_id)
GROUP BY ALL

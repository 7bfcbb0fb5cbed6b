-- uses: all_matches
SELECT least(winner_fk, loser_fk) AS player_a, greatest(winner_fk, loser_fk) AS player_b,
       count(*) AS meetings, count(*) FILTER (winner_fk < loser_fk) AS a_wins,
       count(*) FILTER (winner_fk > loser_fk) AS b_wins,
       count(*) FILTER (trim(round, ' ') = 'F') AS finals,
       avg(minutes) FILTER (minutes > 0) AS avg_minutes
FROM all_matches
WHERE winner_fk <> loser_fk
GROUP BY ALL

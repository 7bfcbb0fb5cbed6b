-- The matches that get a winning chance.
-- uses: dated_matches
SELECT line_no, least(winner_id, loser_id) AS player_a, greatest(winner_id, loser_id) AS player_b,
       winner_id < loser_id AS a_won
FROM dated_matches
WHERE winner_id <> loser_id AND year(date) >= 2020

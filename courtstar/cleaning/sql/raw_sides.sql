-- The winner's and the loser's side of each raw match.
-- uses: dated_matches
SELECT line_no, date, 1 AS is_winner, winner_id AS player_id, winner_name AS name,
       winner_ioc AS ioc, winner_rank AS rank
FROM dated_matches
UNION ALL
SELECT line_no, date, 0, loser_id, loser_name, loser_ioc, loser_rank
FROM dated_matches

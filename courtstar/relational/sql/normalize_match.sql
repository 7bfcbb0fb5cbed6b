SELECT row_number() OVER (ORDER BY line_no) AS id, tourney_id AS tournament_fk, match_num, score,
       best_of, round, minutes, winner_id AS winner_fk, loser_id AS loser_fk
FROM processed_matches

-- The winner's and the loser's side of each cleaned match, with whole numbers.
WITH sides(line_no, is_winner, opponent_id, player_id, country, seed, entry, name, hand, height,
           rank, rank_points, ace, double_fault, service_points, first_in, first_won, second_won,
           service_games, break_points_saved, break_points_faced) AS (
    SELECT line_no, 1, loser_id, COLUMNS('^winner_'), COLUMNS('^w_') FROM processed_matches
    UNION ALL
    SELECT line_no, 0, winner_id, COLUMNS('^loser_'), COLUMNS('^l_') FROM processed_matches
)
SELECT line_no, is_winner, player_id, opponent_id, country, name, hand, entry,
       TRY_CAST(trunc(seed) AS INT)::VARCHAR AS seed,
       TRY_CAST(trunc(COLUMNS(* EXCLUDE (line_no, is_winner, player_id, opponent_id, country,
                                         name, hand, entry, seed))) AS INT)
FROM sides

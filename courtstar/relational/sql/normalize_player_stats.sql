-- uses: file_sides
SELECT row_number() OVER (ORDER BY line_no, is_winner DESC) AS id,
       dense_rank() OVER (ORDER BY line_no) AS match_fk, player_id AS player_fk, is_winner, seed,
       entry, rank, rank_points, ace, double_fault, service_points, first_in, first_won,
       second_won, service_games, break_points_saved, break_points_faced
FROM file_sides

-- uses: file_sides
SELECT line_no, tourney_date AS date, player_id, opponent_id AS opponent_player_id,
       tourney_id AS tournament_id, trim(country, ' ') AS country_name, trim(score, ' ') AS score,
       best_of, trim(round, ' ') AS round, seed, trim(entry, ' ') AS entry, rank, is_winner,
       match_num, ace, double_fault, service_points, first_in, first_won, second_won,
       service_games, break_points_saved, break_points_faced, rank_points, minutes
FROM file_sides JOIN processed_matches USING (line_no)

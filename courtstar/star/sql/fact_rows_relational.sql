SELECT s.id AS stats_id, start_date AS date, player_fk AS player_id,
       CASE WHEN player_fk = winner_fk THEN loser_fk ELSE winner_fk END AS opponent_player_id,
       tournament_fk AS tournament_id, trim(c.name, ' ') AS country_name,
       trim(score, ' ') AS score, best_of, trim(round, ' ') AS round, trim(seed, ' ') AS seed,
       trim(entry, ' ') AS entry, rank, is_winner, match_num, ace, double_fault, service_points,
       first_in, first_won, second_won, service_games, break_points_saved, break_points_faced,
       rank_points, minutes
FROM db_player_stats s
JOIN db_match m ON m.id = match_fk
JOIN db_tournament t ON t.id = tournament_fk
JOIN db_player p ON p.id = player_fk
LEFT JOIN db_country c ON c.id = p.country_fk

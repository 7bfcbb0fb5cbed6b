-- The facts before they are numbered. Those from the file keep their line_no.
-- uses: appearances, dim_date, dim_player, dim_tournament, dim_country, dim_match_info
SELECT line_no, date_tk, p.player_tk, o.player_tk AS opponent_player_tk, tournament_tk, country_tk,
       match_info_tk, is_winner, match_num, ace, double_fault, service_points, first_in, first_won,
       second_won, service_games, break_points_saved, break_points_faced, rank_points, minutes
FROM appearances a
LEFT JOIN dim_date d ON d.date = a.date
LEFT JOIN dim_player p ON p.player_id = a.player_id
LEFT JOIN dim_player o ON o.player_id = a.opponent_player_id
LEFT JOIN dim_tournament t ON t.tournament_id = a.tournament_id
LEFT JOIN (SELECT DISTINCT written, country_tk FROM country_spellings JOIN dim_country USING (name))
    ON written = a.country_name
LEFT JOIN dim_match_info i
    ON i.score IS NOT DISTINCT FROM a.score AND i.best_of IS NOT DISTINCT FROM a.best_of
    AND i.round IS NOT DISTINCT FROM a.round AND i.seed IS NOT DISTINCT FROM a.seed
    AND i.entry IS NOT DISTINCT FROM a.entry AND i.rank IS NOT DISTINCT FROM a.rank

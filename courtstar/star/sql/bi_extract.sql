-- uses: fact_player_match
WITH players(player_tk, player_name, player_hand, player_height, player_country_name,
             player_region) AS (SELECT * EXCLUDE (player_id) FROM dim_player),
opponents(opponent_player_tk, opponent_name, opponent_hand, opponent_height, opponent_country_name,
          opponent_region) AS (SELECT * FROM players),
countries(country_tk, country_name, country_population, country_region) AS (
    SELECT * EXCLUDE (country_id) FROM dim_country
),
tournaments(tournament_tk, tournament_name, surface, draw_size, tournament_level, tournament_city,
            tournament_country_name, tournament_region) AS (
    SELECT * EXCLUDE (tournament_id) FROM dim_tournament
)
SELECT fact_player_match_tk AS record_id, players.* EXCLUDE (player_tk),
       opponents.* EXCLUDE (opponent_player_tk), countries.* EXCLUDE (country_tk),
       tournaments.* EXCLUDE (tournament_tk), date AS full_date, day, year, quarter, month,
       score, round, best_of, seed, entry, rank, is_winner, ace, double_fault, service_points,
       first_in, first_won, second_won, service_games, break_points_saved, break_points_faced,
       rank_points, minutes
FROM fact_player_match
LEFT JOIN players USING (player_tk)
LEFT JOIN opponents USING (opponent_player_tk)
LEFT JOIN countries USING (country_tk)
LEFT JOIN tournaments USING (tournament_tk)
LEFT JOIN dim_date USING (date_tk)
LEFT JOIN dim_match_info USING (match_info_tk)

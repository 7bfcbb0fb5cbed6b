-- uses: strict_statistics
SELECT fact_player_match_tk, player, opponent, tournament, country, year(start_date)::INT AS year,
       month(start_date)::INT AS month, round, best_of, match_num, ace, double_fault, rank_points,
       minutes
FROM strict_statistics
WHERE fact_player_match_tk <= 5

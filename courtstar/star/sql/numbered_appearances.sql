-- The facts with their key. Those from the file keep their line_no.
-- uses: keyed_appearances
SELECT row_number() OVER (
           ORDER BY date_tk NULLS FIRST, tournament_tk NULLS FIRST, match_num NULLS FIRST,
               player_tk NULLS FIRST, opponent_player_tk NULLS FIRST, country_tk NULLS FIRST,
               match_info_tk, is_winner, ace NULLS FIRST, double_fault NULLS FIRST,
               service_points NULLS FIRST, first_in NULLS FIRST, first_won NULLS FIRST,
               second_won NULLS FIRST, service_games NULLS FIRST, break_points_saved NULLS FIRST,
               break_points_faced NULLS FIRST, rank_points NULLS FIRST, minutes NULLS FIRST
       ) AS fact_player_match_tk, *
FROM keyed_appearances

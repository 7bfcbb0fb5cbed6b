-- uses: strict_statistics
WITH players AS (SELECT id, row_number() OVER (ORDER BY id) AS tk FROM db_player),
tournaments AS (SELECT id, row_number() OVER (ORDER BY id) AS tk FROM db_tournament),
countries AS (SELECT id, row_number() OVER (ORDER BY id) AS tk FROM db_country),
dates AS (
    SELECT start_date, row_number() OVER (ORDER BY start_date) AS tk
    FROM db_tournament WHERE start_date IS NOT NULL GROUP BY start_date
),
contexts AS (
    SELECT *, row_number() OVER (ORDER BY round NULLS FIRST, best_of NULLS FIRST, score NULLS FIRST,
                                 seed NULLS FIRST, entry NULLS FIRST, rank NULLS FIRST) AS tk
    FROM (SELECT DISTINCT score, best_of, round, seed, entry, rank
          FROM db_player_stats JOIN db_match m ON m.id = match_fk)
)
SELECT fact_player_match_tk, d.tk AS date_tk, p.tk AS player_tk, o.tk AS opponent_player_tk,
       t.tk AS tournament_tk, c.tk AS country_tk, i.tk AS match_info_tk, match_num, ace,
       double_fault, service_points, first_in, first_won, second_won, service_games,
       break_points_saved, break_points_faced, rank_points, minutes
FROM strict_statistics s
JOIN dates d USING (start_date)
JOIN players p ON p.id = player_fk
JOIN players o ON o.id = opponent_fk
JOIN tournaments t ON t.id = tournament_fk
JOIN countries c ON c.id = country_fk
JOIN contexts i
    ON i.score IS NOT DISTINCT FROM s.score AND i.best_of IS NOT DISTINCT FROM s.best_of
    AND i.round IS NOT DISTINCT FROM s.round AND i.seed IS NOT DISTINCT FROM s.seed
    AND i.entry IS NOT DISTINCT FROM s.entry AND i.rank IS NOT DISTINCT FROM s.rank

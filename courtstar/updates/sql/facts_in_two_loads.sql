-- The facts when the file is added to a star of the relational tables: every table numbers the
-- rows of the first load first. full_key is the fact's key in a build of both sources at once.
-- uses: numbered_appearances
WITH dates AS (
    SELECT date_tk, date, row_number() OVER (
        ORDER BY NOT EXISTS (FROM db_tournament WHERE start_date = date), date_tk) AS tk
    FROM dim_date
),
players AS (
    SELECT player_tk, player_id, is_new, row_number() OVER (ORDER BY is_new, player_tk) AS tk
    FROM (SELECT *, player_id NOT IN (SELECT id FROM db_player) AS is_new FROM dim_player)
),
tournaments AS (
    SELECT tournament_tk, tournament_id, row_number() OVER (
        ORDER BY tournament_id NOT IN (SELECT id FROM db_tournament), tournament_tk) AS tk
    FROM dim_tournament
),
countries AS (
    SELECT country_tk, name, row_number() OVER (ORDER BY country_id IS NULL, country_tk) AS tk
    FROM dim_country
),
contexts AS (
    SELECT match_info_tk, row_number() OVER (ORDER BY is_new, match_info_tk) AS tk
    FROM (SELECT max(match_info_tk) AS match_info_tk, count(*) = 1 AS is_new
          FROM (FROM dim_match_info UNION ALL BY NAME FROM stored_match_contexts)
          GROUP BY score, best_of, round, seed, entry, rank)
),
rekeyed AS (
    SELECT f.* EXCLUDE (line_no, fact_player_match_tk)
               REPLACE (d.tk AS date_tk, p.tk AS player_tk, o.tk AS opponent_player_tk,
                        t.tk AS tournament_tk, c.tk AS country_tk, i.tk AS match_info_tk),
           if(line_no IS NULL, 1, 2) AS load_no, date, p.player_id,
           o.player_id AS opponent_player_id, tournament_id, name AS country_name,
           fact_player_match_tk AS full_key
    FROM numbered_appearances f
    LEFT JOIN dates d ON d.date_tk = f.date_tk
    LEFT JOIN players p ON p.player_tk = f.player_tk
    LEFT JOIN players o ON o.player_tk = f.opponent_player_tk AND (line_no NOTNULL OR NOT o.is_new)
    LEFT JOIN tournaments t ON t.tournament_tk = f.tournament_tk
    LEFT JOIN countries c ON c.country_tk = f.country_tk
    LEFT JOIN contexts i ON i.match_info_tk = f.match_info_tk
)
SELECT row_number() OVER (
           ORDER BY load_no, date_tk NULLS FIRST, tournament_tk NULLS FIRST, match_num NULLS FIRST,
               player_tk NULLS FIRST, opponent_player_tk NULLS FIRST, country_tk NULLS FIRST,
               match_info_tk, is_winner, ace NULLS FIRST, double_fault NULLS FIRST,
               service_points NULLS FIRST, first_in NULLS FIRST, first_won NULLS FIRST,
               second_won NULLS FIRST, service_games NULLS FIRST, break_points_saved NULLS FIRST,
               break_points_faced NULLS FIRST, rank_points NULLS FIRST, minutes NULLS FIRST
       ) AS fact_player_match_tk, *
FROM rekeyed

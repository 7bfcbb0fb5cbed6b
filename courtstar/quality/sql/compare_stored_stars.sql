-- Each content is a JSON array, in which null equals null.
-- uses: strict_statistics, fact_player_match
WITH old(table_name, content) AS (
    SELECT 'dim_player', json_array(p.id, p.name, hand, height, c.name, region)
    FROM db_player p LEFT JOIN db_country c ON c.id = country_fk
    UNION ALL
    SELECT 'dim_tournament', json_array(t.id, t.name, surface, draw_size, level, city, c.name, region)
    FROM db_tournament t LEFT JOIN db_country c ON c.id = country_fk
    UNION ALL SELECT 'dim_country', json_array(id, name, population, region) FROM db_country
    UNION ALL
    SELECT DISTINCT 'dim_date', json_array(start_date) FROM db_tournament WHERE start_date NOTNULL
    UNION ALL
    SELECT DISTINCT 'dim_match_info', json_array(score, best_of, round, seed, entry, rank)
    FROM db_player_stats JOIN db_match m ON m.id = match_fk
    UNION ALL
    SELECT 'fact_player_match', json_array(
        start_date, player_fk, opponent_fk, tournament_fk, country, score, best_of, round, seed,
        entry, rank, match_num, ace, double_fault, service_points, first_in, first_won, second_won,
        service_games, break_points_saved, break_points_faced, rank_points, minutes)
    FROM strict_statistics
),
new(table_name, content) AS (
    SELECT 'dim_player', json_array(player_id, name, hand, height, country_name, region)
    FROM dim_player
    UNION ALL
    SELECT 'dim_tournament',
           json_array(tournament_id, name, surface, draw_size, level, city, country_name, region)
    FROM dim_tournament
    UNION ALL SELECT 'dim_country', json_array(country_id, name, population, region) FROM dim_country
    UNION ALL SELECT 'dim_date', json_array(date) FROM dim_date
    UNION ALL
    SELECT 'dim_match_info', json_array(score, best_of, round, seed, entry, rank) FROM dim_match_info
    UNION ALL
    SELECT 'fact_player_match', json_array(
        date, p.player_id, o.player_id, tournament_id, c.name, score, best_of, round, seed,
        entry, rank, match_num, ace, double_fault, service_points, first_in, first_won, second_won,
        service_games, break_points_saved, break_points_faced, rank_points, minutes)
    FROM fact_player_match f
    LEFT JOIN dim_date USING (date_tk)
    LEFT JOIN dim_player p ON p.player_tk = f.player_tk
    LEFT JOIN dim_player o ON o.player_tk = f.opponent_player_tk
    LEFT JOIN dim_tournament USING (tournament_tk)
    LEFT JOIN dim_country c USING (country_tk)
    LEFT JOIN dim_match_info USING (match_info_tk)
),
counted AS (
    SELECT table_name, count(*) FILTER (is_old) AS a, count(*) FILTER (NOT is_old) AS b
    FROM (SELECT *, true AS is_old FROM old UNION ALL SELECT *, false FROM new)
    GROUP BY table_name, content
    UNION ALL
    SELECT unnest(['dim_player', 'dim_tournament', 'dim_country', 'dim_date', 'dim_match_info',
                   'fact_player_match']), 0, 0
)
SELECT table_name, sum(a)::BIGINT AS old_rows, sum(b)::BIGINT AS new_rows,
       sum(least(a, b))::BIGINT AS kept_rows, sum(a - least(a, b))::BIGINT AS removed_rows,
       sum(b - least(a, b))::BIGINT AS added_rows
FROM counted
GROUP BY table_name

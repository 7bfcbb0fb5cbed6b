-- uses: bi_extract
SELECT (2 - bit_count(grouping(tournament_level, tournament_name)))::INT AS depth,
       tournament_level, tournament_name, count(*) AS records,
       avg(rank) FILTER (rank > 0) AS avg_rank,
       sum(first_in) FILTER (service_points IS NOT NULL)
           / nullif(sum(service_points) FILTER (first_in IS NOT NULL), 0) AS first_in_rate,
       sum(first_won) FILTER (first_in IS NOT NULL)
           / nullif(sum(first_in) FILTER (first_won IS NOT NULL), 0) AS first_won_rate,
       sum(break_points_saved) FILTER (break_points_faced IS NOT NULL)
           / nullif(sum(break_points_faced) FILTER (break_points_saved IS NOT NULL), 0)
           AS break_save_rate
FROM bi_extract
GROUP BY ROLLUP (tournament_level, tournament_name)

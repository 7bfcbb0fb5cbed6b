-- uses: dated_matches
SELECT year(date)::INT AS season, tourney_level, count(*) AS row_count,
       count(*) FILTER (serve_counts = 0) AS no_serve_stats,
       count(*) FILTER (serve_counts BETWEEN 1 AND 17) AS some_serve_stats,
       count(*) FILTER (minutes IS NULL) AS no_minutes,
       count(*) FILTER (winner_ht IS NULL OR loser_ht IS NULL) AS no_height,
       count(*) FILTER (winner_rank IS NULL OR loser_rank IS NULL) AS no_rank
FROM (SELECT *, list_count([*COLUMNS('^[wl]_')]) AS serve_counts FROM dated_matches)
GROUP BY ALL

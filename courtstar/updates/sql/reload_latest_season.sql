-- uses: all_matches
SELECT year AS season, if(reloaded, 2, 1) AS load_no, count(*) AS matches,
       coalesce(sum(minutes), 0)::BIGINT AS total_minutes
FROM (SELECT *, year = (SELECT year(max(tourney_date)) FROM processed_matches) AS reloaded
      FROM all_matches)
WHERE id IS NOT NULL OR reloaded
GROUP BY ALL

-- uses: dim_tournament
WITH steps(child_column, parent_column, child_value, parent) AS (
    SELECT 'country_name', 'region', country_name, region FROM dim_tournament
    UNION ALL SELECT 'city', 'country_name', city, country_name FROM dim_tournament
    UNION ALL SELECT 'name', 'city', name, city FROM dim_tournament
    UNION ALL SELECT 'name', 'level', name, level FROM dim_tournament
)
SELECT child_column, parent_column, child_value, count(*) AS parent_count,
       sum(editions)::BIGINT AS tournament_count,
       first(parent ORDER BY editions DESC, parent) AS main_parent, max(editions) AS main_count
FROM (SELECT *, count(*) AS editions FROM steps WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL)
GROUP BY ALL
HAVING count(*) > 1

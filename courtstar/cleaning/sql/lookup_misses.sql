WITH kept AS (SELECT * FROM raw_matches WHERE tourney_level IS DISTINCT FROM 'D'),
used AS (
    SELECT lookup_name, key_value, count(*) AS uses
    FROM (SELECT 'tourney_places' AS lookup_name, tourney_name AS key_value FROM kept
          UNION ALL SELECT 'ioc_countries', winner_ioc FROM kept
          UNION ALL SELECT 'ioc_countries', loser_ioc FROM kept)
    WHERE key_value IS NOT NULL
    GROUP BY ALL
),
listed AS (
    SELECT 'tourney_places' AS lookup_name, tourney_name AS key_value, count(*) AS entries,
           bool_or(tourney_city IS NULL OR tourney_country IS NULL) AS has_null
    FROM tourney_places GROUP BY ALL
    UNION ALL
    SELECT 'ioc_countries', ioc, count(*), bool_or(country IS NULL) FROM ioc_countries GROUP BY ALL
)
SELECT lookup_name, key_value,
       CASE WHEN entries IS NULL THEN 'missing'
            WHEN entries > 1 THEN 'repeated'
            WHEN has_null THEN 'incomplete' END AS problem,
       coalesce(entries, 0) AS lookup_rows, uses
FROM used LEFT JOIN listed USING (lookup_name, key_value)
WHERE problem IS NOT NULL

WITH survivors AS (
    SELECT tournament_id, draw_size, trim(level, ' ') AS level,
           array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(lower(trim(
               COLUMNS(['name', 'surface', 'city', 'country_name', 'region']), ' ')), ' ')], ' ')
    FROM (SELECT t.id AS tournament_id, NULL AS line_no, t.name, surface, draw_size, level, city,
                 c.name AS country_name, region
          FROM db_tournament t LEFT JOIN db_country c ON c.id = country_fk
          UNION ALL
          SELECT tourney_id, line_no, tourney_name, surface, draw_size, tourney_level,
                 tourney_city, tourney_country, NULL
          FROM processed_matches)
    QUALIFY row_number() OVER (PARTITION BY tournament_id ORDER BY line_no NULLS FIRST) = 1
)
SELECT row_number() OVER (ORDER BY tournament_id) AS tournament_tk,
       tournament_id, name, surface, draw_size, level, city, country_name, region
FROM survivors

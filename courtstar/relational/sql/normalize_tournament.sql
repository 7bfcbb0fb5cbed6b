-- uses: normalize_country
SELECT tourney_id AS id, tourney_name AS name, surface, draw_size, tourney_level AS level,
       tourney_date AS start_date, tourney_city AS city, c.id AS country_fk
FROM processed_matches JOIN normalize_country c ON c.name = tourney_country
QUALIFY row_number() OVER (PARTITION BY tourney_id ORDER BY line_no) = 1

-- uses: file_sides, normalize_country
SELECT player_id AS id, s.name, hand, height, c.id AS country_fk
FROM file_sides s JOIN normalize_country c ON c.name = s.country
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY is_winner DESC, line_no) = 1

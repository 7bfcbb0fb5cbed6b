-- uses: filled_matches
SELECT *
FROM (SELECT line_no, tourney_id, tourney_country, tourney_city, m.* EXCLUDE (line_no, tourney_id)
      FROM filled_matches m
      JOIN tourney_places p ON p.tourney_name = m.tourney_name
      WHERE tourney_level IS DISTINCT FROM 'D')
WHERE COLUMNS(*) IS NOT NULL

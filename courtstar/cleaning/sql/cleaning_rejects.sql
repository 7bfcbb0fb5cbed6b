-- uses: filled_matches, clean_matches
SELECT line_no,
       CASE WHEN tourney_level = 'D' THEN 'team_tie'
            WHEN tourney_id IS NULL THEN 'bad_id'
            WHEN tourney_date IS NULL THEN 'bad_date'
            WHEN NOT EXISTS (SELECT 1 FROM tourney_places p
                             WHERE p.tourney_name = m.tourney_name
                               AND tourney_city IS NOT NULL AND tourney_country IS NOT NULL)
                 THEN 'no_place'
            WHEN winner_country IS NULL OR loser_country IS NULL THEN 'no_country'
            ELSE 'missing_value' END AS reason
FROM filled_matches m
WHERE line_no NOT IN (SELECT line_no FROM clean_matches)

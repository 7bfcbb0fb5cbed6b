-- The parsed matches with median heights for missing ones.
-- uses: parsed_matches
WITH kept AS (SELECT * FROM parsed_matches WHERE tourney_level IS DISTINCT FROM 'D')
SELECT * REPLACE (coalesce(winner_ht, (SELECT median(winner_ht) FROM kept)) AS winner_ht,
                  coalesce(loser_ht, (SELECT median(loser_ht) FROM kept)) AS loser_ht)
FROM parsed_matches

-- Each country name of either source, trimmed as ``written``, with its conformed attributes.
SELECT trim(name, ' ') AS written, id, population,
       array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(
           lower(trim(COLUMNS(['name', 'region']), ' ')), ' ')], ' ')
FROM (SELECT * FROM db_country
      UNION BY NAME
      SELECT unnest([tourney_country, winner_country, loser_country]) AS name
      FROM processed_matches)

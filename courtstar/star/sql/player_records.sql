-- Every description of a player, conformed. Relational ones have no line_no.
-- uses: file_sides
SELECT player_id, line_no, is_winner, trim(hand, ' ') AS hand, height,
       array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(
           lower(trim(COLUMNS(['name', 'country_name', 'region']), ' ')), ' ')], ' ')
FROM (SELECT p.id AS player_id, p.name, hand, height, c.name AS country_name, region
      FROM db_player p LEFT JOIN db_country c ON c.id = country_fk
      UNION ALL BY NAME
      SELECT player_id, line_no, is_winner, name, hand, height, country AS country_name
      FROM file_sides)

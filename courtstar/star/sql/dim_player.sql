-- uses: player_records
SELECT row_number() OVER (ORDER BY player_id) AS player_tk,
       player_id, name, hand, height, country_name, region
FROM (SELECT * FROM player_records
      QUALIFY row_number() OVER (
          PARTITION BY player_id ORDER BY is_winner DESC NULLS FIRST, line_no) = 1)

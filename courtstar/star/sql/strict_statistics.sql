-- The statistics rows for which every dimension of the strict star has a member.
SELECT row_number() OVER (ORDER BY s.id) AS fact_player_match_tk, s.* EXCLUDE (id),
       m.* EXCLUDE (id), start_date, o.id AS opponent_fk, p.country_fk,
       p.name AS player, o.name AS opponent, t.name AS tournament, c.name AS country
FROM db_player_stats s
JOIN db_match m ON m.id = match_fk
JOIN db_tournament t ON t.id = tournament_fk AND start_date IS NOT NULL
JOIN db_player p ON p.id = player_fk
JOIN db_country c ON c.id = p.country_fk
JOIN db_player o ON o.id = CASE WHEN player_fk = winner_fk THEN loser_fk ELSE winner_fk END

WITH delivered AS (
    SELECT line_no, tourney_id AS tournament_fk, match_num,
           struct_pack(score, best_of, round, minutes, winner_fk := winner_id, loser_fk := loser_id)
               AS new
    FROM processed_matches
    QUALIFY row_number() OVER (PARTITION BY tourney_id, match_num ORDER BY line_no DESC) = 1
),
stored AS (
    SELECT id, tournament_fk, match_num,
           struct_pack(score, best_of, round, minutes, winner_fk, loser_fk) AS old
    FROM db_match
)
SELECT id, tournament_fk, match_num, unnest(coalesce(new, old)),
       if(coalesce(new, old) IS DISTINCT FROM old, 'updated', 'unchanged') AS action
FROM stored LEFT JOIN delivered USING (tournament_fk, match_num)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM stored) + turn, tournament_fk, match_num, unnest(new),
       'inserted'
FROM (SELECT *, row_number() OVER (ORDER BY line_no) AS turn
      FROM delivered ANTI JOIN stored USING (tournament_fk, match_num))

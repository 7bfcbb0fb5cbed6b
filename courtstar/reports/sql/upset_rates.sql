WITH ranks AS (
    SELECT best_of, TRY_CAST(trunc(winner_rank) AS INT) AS won,
           TRY_CAST(trunc(loser_rank) AS INT) AS lost
    FROM processed_matches
    UNION ALL
    SELECT best_of, w.rank, l.rank
    FROM db_match m
    JOIN db_player_stats w ON w.match_fk = m.id AND w.is_winner = 1
    JOIN db_player_stats l ON l.match_fk = m.id AND l.is_winner = 0
    WHERE m.id IN (SELECT match_fk FROM db_player_stats GROUP BY ALL HAVING count(*) = 2)
)
SELECT best_of,
       list_max([gap FOR gap IN [1, 10, 50, 100, 500] IF gap <= abs(won - lost)]) AS gap_from,
       count(*) AS matches, count(*) FILTER (won > lost) AS upsets, upsets / matches AS upset_rate
FROM ranks
WHERE won > 0 AND lost > 0 AND won <> lost
GROUP BY best_of, gap_from

-- uses: clean_matches
WITH sides(player_id, opponent_id, won, ace, tourney_id, minutes) AS (
    SELECT winner_id, loser_id, true, w_ace, tourney_id, minutes FROM clean_matches
    UNION ALL
    SELECT loser_id, winner_id, false, l_ace, tourney_id, minutes FROM clean_matches
)
SELECT player_id, count(*) AS appearances, count(*) FILTER (won) AS wins,
       count(DISTINCT opponent_id) AS opponents, count(DISTINCT tourney_id) AS tournaments,
       coalesce(sum(TRY_CAST(trunc(ace) AS INT)), 0)::BIGINT AS aces,
       sum(minutes)::BIGINT AS minutes
FROM sides
GROUP BY player_id

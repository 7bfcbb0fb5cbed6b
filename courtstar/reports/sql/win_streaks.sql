-- uses: appearances
WITH numbered AS (
    SELECT player_id, date, is_winner = 1 AS won,
           count(*) FILTER (is_winner <> 1) OVER (
               PARTITION BY player_id
               ORDER BY date, tournament_id, match_num NULLS FIRST, is_winner <> 1) AS run
    FROM appearances WHERE date IS NOT NULL
),
runs AS (
    SELECT player_id, run, count(*) FILTER (won) AS wins, min(date) FILTER (won) AS first_win,
           max(date) FILTER (won) AS last_win
    FROM numbered GROUP BY ALL
)
SELECT player_id, max(wins) AS longest_streak,
       first(first_win ORDER BY wins DESC, run) AS streak_from,
       first(last_win ORDER BY wins DESC, run) AS streak_to,
       first(wins ORDER BY run DESC) AS current_streak
FROM runs
GROUP BY player_id

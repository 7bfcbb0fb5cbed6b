-- uses: appearances
WITH days AS (
    SELECT player_id, date,
           (date - lag(date) OVER (PARTITION BY player_id ORDER BY date))::INT AS rest_days
    FROM appearances WHERE date IS NOT NULL GROUP BY player_id, date
)
SELECT d.player_id, d.date, count(a.date) AS prior_matches,
       count(*) FILTER (is_winner = 1) AS prior_wins,
       prior_wins / nullif(prior_matches, 0) AS prior_win_rate, avg(ace) AS prior_avg_aces,
       rest_days
FROM days d
LEFT JOIN appearances a ON a.player_id = d.player_id AND d.date - a.date BETWEEN 1 AND 364
GROUP BY d.player_id, d.date, rest_days

-- uses: bi_extract
SELECT grouping(surface, player_hand, opponent_hand)::INT AS totalled,
       surface, player_hand, opponent_hand, count(*) AS records,
       count(*) FILTER (is_winner = 1) AS wins, wins / nullif(records, 0) AS win_rate,
       avg(ace) AS avg_aces
FROM bi_extract
GROUP BY CUBE (surface, player_hand, opponent_hand)

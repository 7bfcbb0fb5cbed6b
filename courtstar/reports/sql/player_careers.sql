-- uses: appearances
SELECT player_id, count(*) AS matches, count(*) FILTER (is_winner = 1) AS wins,
       count(DISTINCT tournament_id) FILTER (is_winner = 1 AND round = 'F') AS titles,
       count(DISTINCT opponent_player_id) AS opponents, min(date) AS first_date,
       max(date) AS last_date, min(rank) FILTER (rank > 0) AS best_rank,
       sum(ace) FILTER (service_points IS NOT NULL)
           / nullif(sum(service_points) FILTER (ace IS NOT NULL), 0) AS ace_rate
FROM appearances
GROUP BY player_id

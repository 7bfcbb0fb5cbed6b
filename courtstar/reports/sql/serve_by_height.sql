-- uses: bi_extract
SELECT surface, player_height // 5 * 5 AS height_band, count(*) AS records,
       sum(ace) / sum(service_points) AS ace_rate, median(ace / service_points) AS median_ace_rate,
       avg((is_winner = 1)::INT) AS win_rate
FROM bi_extract
WHERE player_height > 0 AND service_points > 0 AND ace IS NOT NULL
GROUP BY ALL

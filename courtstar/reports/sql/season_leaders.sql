-- uses: keyed_appearances
SELECT *, (rank() OVER (PARTITION BY year, surface ORDER BY wins DESC))::INT AS place
FROM (SELECT year, surface, player_id, p.name, count(*) AS matches,
             count(*) FILTER (is_winner = 1) AS wins
      FROM keyed_appearances
      JOIN dim_date USING (date_tk)
      JOIN dim_tournament USING (tournament_tk)
      JOIN dim_player p USING (player_tk)
      WHERE surface IS NOT NULL
      GROUP BY ALL)
QUALIFY wins > 0 AND place <= 10

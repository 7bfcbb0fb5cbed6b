-- uses: keyed_appearances
SELECT *, wins / nullif(records, 0) AS win_rate,
       CASE WHEN population > 0 THEN wins * 1e6 / population END AS wins_per_million,
       (rank() OVER (PARTITION BY region ORDER BY wins DESC))::INT AS region_rank
FROM (SELECT name, region, population, count(is_winner) AS records,
             count(*) FILTER (is_winner = 1) AS wins, count(DISTINCT player_tk) AS players
      FROM dim_country LEFT JOIN keyed_appearances USING (country_tk)
      GROUP BY ALL)

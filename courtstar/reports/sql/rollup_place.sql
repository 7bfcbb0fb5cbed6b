-- uses: keyed_appearances
SELECT (4 - bit_count(grouping(region, country_name, city, name)))::INT AS depth,
       region, country_name, city, name, count(*) AS records,
       count(DISTINCT tournament_tk) AS tournaments, count(DISTINCT player_tk) AS players,
       sum(ace)::BIGINT AS aces, avg(minutes) AS avg_minutes
FROM keyed_appearances LEFT JOIN dim_tournament USING (tournament_tk)
GROUP BY ROLLUP (region, country_name, city, name)

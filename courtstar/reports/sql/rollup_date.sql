-- uses: keyed_appearances
SELECT (4 - bit_count(grouping(year, quarter, month, day)))::INT AS depth,
       year, quarter, month, day, count(*) AS records, count(DISTINCT player_tk) AS players,
       sum(ace)::BIGINT AS aces, sum(double_fault)::BIGINT AS double_faults,
       avg(minutes) AS avg_minutes
FROM keyed_appearances LEFT JOIN dim_date USING (date_tk)
GROUP BY ROLLUP (year, quarter, month, day)

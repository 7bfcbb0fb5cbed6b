-- The players who get a serving style, with the rates that decide it.
-- uses: appearances
SELECT player_id, sum(ace) / sum(service_points) AS ace_rate,
       sum(double_fault) / sum(service_points) AS fault_rate,
       sum(first_in) / sum(service_points) AS first_in_rate,
       sum(first_won) / sum(first_in) AS first_won_rate
FROM appearances
WHERE COLUMNS(['ace', 'double_fault', 'service_points', 'first_in', 'first_won']) IS NOT NULL
GROUP BY player_id
HAVING sum(service_points) >= 500 AND sum(first_in) > 0

-- The true figures that the monthly player sketches estimate.
-- uses: raw_sides
SELECT 3 - bit_count(grouping(year, quarter, month)) AS depth, year, quarter, month,
       count(*) // 2 AS matches, count(DISTINCT player_id) AS players
FROM (SELECT year(date) AS year, quarter(date) AS quarter, month(date) AS month, player_id
      FROM raw_sides WHERE date IS NOT NULL)
GROUP BY ROLLUP (year, quarter, month)

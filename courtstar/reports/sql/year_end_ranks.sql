-- uses: appearances
WITH ranked AS (SELECT * FROM appearances WHERE date IS NOT NULL AND rank > 0),
years AS (
    SELECT player_id, unnest(generate_series(year(min(date)), year(max(date))))::INT AS year
    FROM ranked GROUP BY player_id
),
latest AS (
    SELECT y.player_id, year, date AS as_of_date, rank, rank_points
    FROM years y JOIN ranked r ON r.player_id = y.player_id AND year(date) <= year
    QUALIFY row_number() OVER (
        PARTITION BY y.player_id, year ORDER BY date DESC, rank, rank_points DESC NULLS LAST) = 1
)
SELECT *, rank - lag(rank) OVER (PARTITION BY player_id ORDER BY year) AS rank_change FROM latest

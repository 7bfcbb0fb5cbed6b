-- uses: raw_sides
WITH daily AS (
    SELECT player_id, date, upper(trim(ioc, ' ')) AS ioc FROM raw_sides
    WHERE player_id IS NOT NULL AND ioc IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY player_id, date ORDER BY line_no DESC, is_winner DESC) = 1
),
changes AS (
    SELECT * FROM daily
    QUALIFY ioc IS DISTINCT FROM lag(ioc) OVER (PARTITION BY player_id ORDER BY date)
)
SELECT player_id, (row_number() OVER in_time)::INT AS version_no, ioc, date AS valid_from,
       lead(date) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY player_id ORDER BY date)

-- uses: raw_values
WITH sides(line_no, side, ace, df, svpt, first_in, first_won, second_won, games, saved, faced) AS (
    SELECT line_no, 'winner', COLUMNS('^w_') FROM raw_values
    UNION ALL
    SELECT line_no, 'loser', COLUMNS('^l_') FROM raw_values
)
SELECT line_no, side, 'negative' AS rule FROM sides
WHERE least(ace, df, svpt, first_in, first_won, second_won, games, saved, faced) < 0
UNION ALL SELECT line_no, side, 'first_in' FROM sides WHERE first_in > svpt
UNION ALL SELECT line_no, side, 'first_won' FROM sides WHERE first_won > first_in
UNION ALL SELECT line_no, side, 'second_serve' FROM sides WHERE second_won + df > svpt - first_in
UNION ALL SELECT line_no, side, 'aces' FROM sides WHERE ace > first_won + second_won
UNION ALL SELECT line_no, side, 'break_points' FROM sides WHERE saved > faced

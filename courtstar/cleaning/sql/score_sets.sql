WITH tokens AS (
    SELECT line_no, unnest(parts) AS token, generate_subscripts(parts, 1) AS place,
           list_has_any(parts, ['RET', 'DEF']) AS stopped_early
    FROM (SELECT line_no, string_split(score, ' ') AS parts FROM raw_matches)
)
SELECT line_no, (row_number() OVER (PARTITION BY line_no ORDER BY place))::INT AS set_no,
       regexp_extract(token, '^[0-9]+')::INT AS winner_games,
       regexp_extract(token, '-([0-9]+)', 1)::INT AS loser_games,
       TRY_CAST(regexp_extract(token, '\(([0-9]+)', 1) AS INT) AS tiebreak_points,
       (greatest(winner_games, loser_games) >= 6 AND abs(winner_games - loser_games) >= 2)
           OR list_sort([winner_games, loser_games]) = [6, 7] AS finished,
       stopped_early
FROM tokens
WHERE regexp_full_match(token, '[0-9]{1,2}-[0-9]{1,2}(\([0-9]{1,2}\))?')

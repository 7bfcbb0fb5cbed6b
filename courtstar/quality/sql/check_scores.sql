-- uses: score_sets
SELECT line_no, best_of, count(*) FILTER (winner_games > loser_games) AS sets_won,
       count(*) FILTER (winner_games < loser_games) AS sets_lost,
       CASE WHEN count(set_no) = 0 THEN 'no_sets'
            WHEN bool_or(stopped_early) THEN 'stopped_early'
            WHEN bool_or(NOT finished) THEN 'unfinished_set'
            WHEN sets_lost > sets_won THEN 'loser_ahead'
            WHEN 2 * sets_won - 1 <> best_of THEN 'set_count' END AS problem
FROM raw_matches LEFT JOIN score_sets USING (line_no)
GROUP BY line_no, best_of
HAVING problem IS NOT NULL

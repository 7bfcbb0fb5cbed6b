-- uses: keyed_appearances
SELECT (2 - grouping(round) - grouping(match_num))::INT AS depth, round, tournament_id, match_num,
       count(*) AS records, (sum(ace) FILTER (is_winner = 1))::BIGINT AS winner_aces,
       (sum(ace) FILTER (is_winner = 0))::BIGINT AS loser_aces, max(minutes) AS max_minutes
FROM keyed_appearances
LEFT JOIN dim_match_info USING (match_info_tk)
LEFT JOIN dim_tournament USING (tournament_tk)
GROUP BY GROUPING SETS ((), (round), (round, tournament_id, match_num))

-- uses: all_matches
WITH counted AS (
    SELECT *, tournament_fk AS tournament_id FROM all_matches
    WHERE tournament_fk IS NOT NULL AND match_num IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tournament_fk, match_num ORDER BY line_no DESC NULLS LAST, id DESC) = 1
),
totals AS (
    SELECT tournament_id, count(*) AS matches,
           list_unique(list(winner_fk) || list(loser_fk))::BIGINT AS entrants,
           max(minutes) AS longest_minutes
    FROM counted GROUP BY ALL
),
finals AS (
    SELECT tournament_id, winner_fk AS champion_id, loser_fk AS runner_up_id, score AS final_score
    FROM counted WHERE trim(round, ' ') = 'F'
    QUALIFY row_number() OVER (PARTITION BY tournament_id ORDER BY match_num DESC) = 1
)
SELECT * FROM totals LEFT JOIN finals USING (tournament_id)

-- uses: all_matches
SELECT tournament_fk AS tournament_id, count(DISTINCT match_num) AS matches,
       count(DISTINCT (match_num, id IS NULL)) - matches AS in_both_sources,
       count(match_num) - matches AS surplus_rows
FROM all_matches
WHERE tournament_fk IS NOT NULL AND match_num IS NOT NULL
GROUP BY tournament_fk
HAVING surplus_rows > 0

-- uses: fact_rows_relational, strict_statistics
WITH items(tournament_id, db_match, file_match, db_fact, lost) AS (
    SELECT tournament_fk, 1, 0, 0, 0 FROM db_match
    UNION ALL SELECT tourney_id, 0, 1, 0, 0 FROM processed_matches
    UNION ALL SELECT tournament_id, 0, 0, 1, 1 FROM fact_rows_relational
    UNION ALL SELECT tournament_fk, 0, 0, 0, -1 FROM strict_statistics
)
SELECT tournament_id, sum(db_match)::BIGINT AS db_matches, sum(file_match)::BIGINT AS file_matches,
       2 * (db_matches + file_matches) AS expected_rows,
       2 * file_matches + sum(db_fact)::BIGINT AS fact_rows,
       fact_rows - expected_rows AS difference, sum(lost)::BIGINT AS strict_lost
FROM items
GROUP BY tournament_id

-- uses: stored_match_contexts, fact_rows_wide
SELECT row_number() OVER (ORDER BY round NULLS FIRST, best_of NULLS FIRST, score NULLS FIRST,
                          seed NULLS FIRST, entry NULLS FIRST, rank NULLS FIRST) AS match_info_tk, *
FROM (SELECT * FROM stored_match_contexts
      UNION SELECT score, best_of, round, seed, entry, rank FROM fact_rows_wide)

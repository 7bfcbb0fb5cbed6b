-- The match context of each statistics row that has a match.
SELECT trim(score, ' ') AS score, best_of, trim(round, ' ') AS round, trim(seed, ' ') AS seed,
       trim(entry, ' ') AS entry, rank
FROM db_player_stats JOIN db_match m ON m.id = match_fk

-- The raw matches with parsed ids and dates, constant fills and the players' countries.
-- uses: dated_matches
WITH codes AS (
    SELECT ioc, country FROM ioc_countries
    QUALIFY row_number() OVER (PARTITION BY ioc ORDER BY line_no DESC) = 1
)
SELECT line_no,
       CASE WHEN regexp_full_match(replace(tourney_id, '-', ''), '[0-9]+')
            THEN TRY_CAST(replace(tourney_id, '-', '') AS BIGINT) END AS tourney_id,
       tourney_name, surface, draw_size, tourney_level, date AS tourney_date, match_num,
       winner_id, won.country AS winner_country, coalesce(winner_seed, 0) AS winner_seed,
       coalesce(winner_entry, 'Main Draw') AS winner_entry, winner_name, winner_hand, winner_ht,
       coalesce(winner_rank, 0) AS winner_rank,
       coalesce(winner_rank_points, 0) AS winner_rank_points,
       loser_id, lost.country AS loser_country, coalesce(loser_seed, 0) AS loser_seed,
       coalesce(loser_entry, 'Main Draw') AS loser_entry, loser_name, loser_hand, loser_ht,
       coalesce(loser_rank, 0) AS loser_rank,
       coalesce(loser_rank_points, 0) AS loser_rank_points,
       score, best_of, round, minutes, COLUMNS('^[wl]_')
FROM dated_matches
LEFT JOIN codes won ON won.ioc = winner_ioc
LEFT JOIN codes lost ON lost.ioc = loser_ioc

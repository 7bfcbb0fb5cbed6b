-- uses: line_fields, raw_columns
WITH misfits AS (
    SELECT line_id
    FROM (SELECT line_id, unnest(fields) AS field, generate_subscripts(fields, 1) AS position
          FROM line_fields)
    JOIN raw_columns USING (position)
    WHERE field IS NOT NULL AND NOT CASE data_type
        WHEN 'string' THEN true
        WHEN 'double' THEN regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?')
                           AND coalesce(isfinite(TRY_CAST(field AS DOUBLE)), false)
        WHEN 'int' THEN regexp_full_match(field, '-?[0-9]+') AND TRY_CAST(field AS INT) IS NOT NULL
        ELSE regexp_full_match(field, '-?[0-9]+') AND TRY_CAST(field AS BIGINT) IS NOT NULL END
),
classified AS (
    SELECT line_id,
           CASE WHEN fields IS NULL THEN 'bad_shape'
                WHEN line_id IN (SELECT line_id FROM misfits) THEN 'bad_value'
                ELSE 'ok' END AS status,
           fields
    FROM line_fields
)
SELECT line_id, status, f[1] AS tourney_id, f[2] AS tourney_name, f[3] AS surface,
       f[4]::INT AS draw_size, f[5] AS tourney_level, f[6]::INT AS tourney_date,
       f[7]::INT AS match_num,
       f[8]::BIGINT AS winner_id, f[9]::DOUBLE AS winner_seed, f[10] AS winner_entry,
       f[11] AS winner_name, f[12] AS winner_hand, f[13]::DOUBLE AS winner_ht, f[14] AS winner_ioc,
       f[15]::DOUBLE AS winner_age, f[16]::DOUBLE AS winner_rank,
       f[17]::DOUBLE AS winner_rank_points,
       f[18]::BIGINT AS loser_id, f[19]::DOUBLE AS loser_seed, f[20] AS loser_entry,
       f[21] AS loser_name, f[22] AS loser_hand, f[23]::DOUBLE AS loser_ht, f[24] AS loser_ioc,
       f[25]::DOUBLE AS loser_age, f[26]::DOUBLE AS loser_rank, f[27]::DOUBLE AS loser_rank_points,
       f[28] AS score, f[29]::INT AS best_of, f[30] AS round, f[31]::INT AS minutes,
       f[32]::DOUBLE AS w_ace, f[33]::DOUBLE AS w_df, f[34]::DOUBLE AS w_svpt,
       f[35]::DOUBLE AS w_1stin, f[36]::DOUBLE AS w_1stwon, f[37]::DOUBLE AS w_2ndwon,
       f[38]::DOUBLE AS w_svgms, f[39]::DOUBLE AS w_bpsaved, f[40]::DOUBLE AS w_bpfaced,
       f[41]::DOUBLE AS l_ace, f[42]::DOUBLE AS l_df, f[43]::DOUBLE AS l_svpt,
       f[44]::DOUBLE AS l_1stin, f[45]::DOUBLE AS l_1stwon, f[46]::DOUBLE AS l_2ndwon,
       f[47]::DOUBLE AS l_svgms, f[48]::DOUBLE AS l_bpsaved, f[49]::DOUBLE AS l_bpfaced
FROM (SELECT line_id, status, if(status = 'ok', fields, NULL) AS f FROM classified)

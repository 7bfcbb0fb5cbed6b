WITH uses AS (
    SELECT tourney_country AS name, 1 AS role, line_no FROM processed_matches
    UNION ALL SELECT winner_country, 2, line_no FROM processed_matches
    UNION ALL SELECT loser_country, 3, line_no FROM processed_matches
),
first_uses AS (
    SELECT * FROM uses QUALIFY row_number() OVER (PARTITION BY name ORDER BY role, line_no) = 1
),
replies AS (SELECT name, if(json_valid(body), body, NULL) AS body FROM country_replies)
SELECT row_number() OVER (ORDER BY role, line_no) AS id, name,
       coalesce(CASE WHEN json_type(body, '$[0].population') IN ('BIGINT', 'UBIGINT')
                     THEN TRY_CAST(body ->> '$[0].population' AS INT) END, 0) AS population,
       CASE WHEN json_type(body, '$[0].region') = 'VARCHAR' THEN body ->> '$[0].region'
            ELSE 'Unknown' END AS region
FROM first_uses LEFT JOIN replies USING (name)

-- uses: player_records, dim_country
WITH stored AS (
    SELECT row_number() OVER (ORDER BY player_id) AS player_tk, player_id, region,
           struct_pack(name, hand, height, country_name) AS old
    FROM player_records WHERE line_no IS NULL
),
delivered AS (
    SELECT player_id, c.region, struct_pack(name := p.name, hand, height, country_name) AS new
    FROM (SELECT * FROM player_records WHERE line_no IS NOT NULL
          QUALIFY row_number() OVER (
              PARTITION BY player_id ORDER BY line_no DESC, is_winner DESC) = 1) p
    LEFT JOIN dim_country c ON c.name = country_name
)
SELECT player_tk, player_id, unnest(coalesce(new, old)),
       if(coalesce(new, old) IS DISTINCT FROM old, delivered.region, stored.region) AS region,
       if(coalesce(new, old) IS DISTINCT FROM old, 'updated', 'unchanged') AS action
FROM stored LEFT JOIN delivered USING (player_id)
UNION ALL
SELECT (SELECT count(*) FROM stored) + turn, player_id, unnest(new), region, 'inserted'
FROM (SELECT *, row_number() OVER (ORDER BY player_id) AS turn
      FROM delivered ANTI JOIN stored USING (player_id))

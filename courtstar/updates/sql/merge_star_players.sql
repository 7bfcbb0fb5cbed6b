-- uses: fact_player_match, player_identity_groups
WITH survivors AS (
    SELECT player_tk AS tk, min(player_id) OVER person AS id,
           arg_min(player_tk, player_id) OVER person AS new_tk
    FROM dim_player LEFT JOIN player_identity_groups USING (player_id)
    WINDOW person AS (PARTITION BY coalesce(person_id, player_id))
)
SELECT f.* REPLACE (p.new_tk AS player_tk, o.new_tk AS opponent_player_tk),
       p.id AS player_id, o.id AS opponent_player_id,
       coalesce(p.new_tk <> p.tk OR o.new_tk <> o.tk, false) AS repointed
FROM fact_player_match f
LEFT JOIN survivors p ON p.tk = f.player_tk
LEFT JOIN survivors o ON o.tk = f.opponent_player_tk

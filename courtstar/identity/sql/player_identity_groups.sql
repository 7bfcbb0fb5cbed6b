-- uses: raw_sides
WITH RECURSIVE labels AS (
    SELECT DISTINCT player_id, lower(trim(name, ' ')) AS name, lower(trim(ioc, ' ')) AS code
    FROM raw_sides WHERE player_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.player_id AS source, b.player_id AS target
    FROM labels a JOIN labels b USING (name, code) WHERE name <> '' AND code <> ''
),
reached(player_id, other) AS (
    SELECT player_id, player_id FROM labels
    UNION
    SELECT player_id, target FROM reached JOIN links ON source = other
)
SELECT player_id, min(other) AS person_id, count(*) AS group_size FROM reached GROUP BY player_id

WITH RECURSIVE links AS (
    SELECT DISTINCT team_id, opponent_id FROM match_sides
), reached (team_id, origin) AS (
    SELECT team_id, team_id FROM links GROUP BY team_id HAVING team_id < min(opponent_id)
    UNION
    SELECT opponent_id, origin FROM reached JOIN links USING (team_id) WHERE opponent_id > origin
)
SELECT team_id, min(origin) AS component_id, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached
GROUP BY team_id

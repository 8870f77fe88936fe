WITH listed AS (
    SELECT id AS match_id, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM (SELECT id, json_items(goals, '$') AS items FROM newest_matches)
), credited AS (
    SELECT match_id, place, json_integer(item, '$.minute') AS minute, json_integer(item, '$.team.id') AS team_id,
        team_id = home_team_id AS at_home
    FROM listed JOIN played_matches USING (match_id)
    WHERE team_id IN (home_team_id, away_team_id)
), running AS (
    SELECT match_id, row_number() OVER so_far AS goal_no, minute, team_id,
        count(*) FILTER (at_home) OVER so_far AS home_goals, count(*) FILTER (NOT at_home) OVER so_far AS away_goals,
        (home_goals - away_goals) * if(at_home, 1, -1) AS margin
    FROM credited WINDOW so_far AS (PARTITION BY match_id ORDER BY minute, place)
)
SELECT * EXCLUDE (margin), CASE WHEN goal_no = 1 THEN 'opener' WHEN margin = 0 THEN 'equaliser'
    WHEN margin = 1 THEN 'takes_lead' WHEN margin > 1 THEN 'extends_lead' ELSE 'pulls_back' END AS effect
FROM running

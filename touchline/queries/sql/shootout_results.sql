WITH taken AS (
    SELECT id AS match_id, json_integer(kick, '$.team.id') AS team_id, (kick -> '$.scored')::VARCHAR = 'true' AS scored
    FROM (SELECT id, unnest(json_items(penalties, '$')) AS kick FROM newest_matches)
)
SELECT match_id, competition_id, season_year, home_team_id, away_team_id, count(*) AS kicks,
    count(*) FILTER (scored AND team_id = home_team_id) AS home_scored,
    count(*) FILTER (scored AND team_id = away_team_id) AS away_scored, winner
FROM played_matches JOIN taken USING (match_id)
GROUP BY ALL

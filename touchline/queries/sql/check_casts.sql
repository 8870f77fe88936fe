WITH found (match_id, json_path, item) AS (
    SELECT id, 'season.startDate', json_at(season, '$.startDate') FROM newest_matches
    UNION ALL SELECT id, 'competition.id', json_at(competition, '$.id') FROM newest_matches
    UNION ALL SELECT id, 'home_team.id', json_at(home_team, '$.id') FROM newest_matches
    UNION ALL SELECT id, 'away_team.id', json_at(away_team, '$.id') FROM newest_matches
    UNION ALL SELECT id, 'score.fullTime.home', json_at(score, '$.fullTime.home') FROM newest_matches
    UNION ALL SELECT id, 'score.fullTime.away', json_at(score, '$.fullTime.away') FROM newest_matches
    UNION ALL SELECT id, 'score.halfTime.home', json_at(score, '$.halfTime.home') FROM newest_matches
    UNION ALL SELECT id, 'score.halfTime.away', json_at(score, '$.halfTime.away') FROM newest_matches
    UNION ALL SELECT id, 'goals[].minute', unnest(json_at(goals, '$[*].minute')) FROM newest_matches
    UNION ALL SELECT id, 'bookings[].minute', unnest(json_at(bookings, '$[*].minute')) FROM newest_matches
    UNION ALL SELECT id, 'substitutions[].minute', unnest(json_at(substitutions, '$[*].minute')) FROM newest_matches
)
SELECT match_id, json_path, count(*) AS bad_values
FROM found
WHERE json_type(item) <> 'NULL'
    AND if(json_path = 'season.startDate', json_date(item, '$') IS NULL, json_integer(item, '$') IS NULL)
GROUP BY ALL

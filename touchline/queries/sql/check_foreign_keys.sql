WITH used (model, column_name, missing_id, parent_model) AS (
    SELECT 'dim_competitions', 'area_id', area_id, 'dim_areas' FROM dim_competitions
    UNION ALL SELECT 'dim_teams', 'area_id', area_id, 'dim_areas' FROM dim_teams
    UNION ALL SELECT 'dim_seasons', 'competition_id', competition_id, 'dim_competitions' FROM dim_seasons
    UNION ALL SELECT 'fct_matches', 'competition_id', competition_id, 'dim_competitions' FROM fct_matches
    UNION ALL SELECT 'fct_standings', 'competition_id', competition_id, 'dim_competitions' FROM fct_standings
    UNION ALL SELECT 'fct_top_scorers', 'competition_id', competition_id, 'dim_competitions' FROM fct_top_scorers
    UNION ALL SELECT 'fct_matches', 'home_team_id', home_team_id, 'dim_teams' FROM fct_matches
    UNION ALL SELECT 'fct_matches', 'away_team_id', away_team_id, 'dim_teams' FROM fct_matches
    UNION ALL SELECT 'fct_standings', 'team_id', team_id, 'dim_teams' FROM fct_standings
    UNION ALL SELECT 'fct_top_scorers', 'team_id', team_id, 'dim_teams' FROM fct_top_scorers
    UNION ALL SELECT 'fct_match_events', 'team_id', team_id, 'dim_teams' FROM fct_match_events
    UNION ALL SELECT 'fct_top_scorers', 'person_id', person_id, 'dim_persons' FROM fct_top_scorers
    UNION ALL SELECT 'fct_match_events', 'person_id', person_id, 'dim_persons' FROM fct_match_events
    UNION ALL SELECT 'fct_match_events', 'match_id', match_id, 'fct_matches' FROM fct_match_events
), present (parent_model, missing_id) AS (
    SELECT 'dim_areas', id FROM raw_areas UNION SELECT 'dim_competitions', id FROM raw_competitions
    UNION SELECT 'dim_teams', id FROM raw_teams UNION SELECT 'dim_persons', id FROM raw_persons
    UNION SELECT 'fct_matches', id FROM raw_matches
)
SELECT *, count(*) AS row_count FROM used ANTI JOIN present USING (parent_model, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL

SELECT table_name, competition_code, season_year, count(*) AS rows_loaded,
    min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM (
    SELECT 'raw_matches' AS table_name, competition_code, season_year, _ingested_at
    FROM landed_match_versions WHERE from_first = 1
    UNION ALL SELECT 'raw_teams', competition_code, season_year, _ingested_at FROM landed_teams
    UNION ALL SELECT 'raw_standings', competition_code, season_year, _ingested_at FROM landed_standings
    UNION ALL SELECT 'raw_top_scorers', competition_code, season_year, _ingested_at FROM landed_scorers
    UNION ALL SELECT 'raw_areas', NULL, NULL, _ingested_at FROM landed_areas
    UNION ALL SELECT 'raw_competitions', NULL, NULL, _ingested_at FROM landed_competitions
    UNION ALL SELECT 'raw_persons', NULL, NULL, _ingested_at FROM landed_persons
)
GROUP BY ALL

WITH counts (name, stored, appended) AS (
    SELECT 'areas', (SELECT count(*) FROM raw_areas), count(*) FROM ingest_areas
    UNION ALL SELECT 'competitions', (SELECT count(*) FROM raw_competitions), count(*) FROM ingest_competitions
    UNION ALL SELECT 'matches', (SELECT count(*) FROM raw_matches), count(*) FROM ingest_matches
    UNION ALL SELECT 'teams', (SELECT count(*) FROM raw_teams), count(*) FROM ingest_teams
    UNION ALL SELECT 'persons', (SELECT count(*) FROM raw_persons), count(*) FROM ingest_persons
    UNION ALL SELECT 'standings', (SELECT count(*) FROM raw_standings), count(*) FROM ingest_standings
    UNION ALL SELECT 'top_scorers', (SELECT count(*) FROM raw_top_scorers), count(*) FROM ingest_top_scorers
)
SELECT 'raw_' || name AS table_name, stored AS rows_before, appended AS rows_appended,
    0::BIGINT AS rerun_appended, stored + appended AS rows_after,
    (SELECT count(*) FROM judged_responses WHERE resource = name AND status <> 'readable') AS responses_rejected
FROM counts

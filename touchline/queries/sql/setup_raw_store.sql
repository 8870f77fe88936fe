SELECT table_name, moment::DATE AS partition_day, count(*) AS row_count
FROM (
    SELECT 'raw_matches' AS table_name, utc_date AS moment FROM raw_matches
    UNION ALL SELECT 'raw_areas', _ingested_at FROM raw_areas
    UNION ALL SELECT 'raw_competitions', _ingested_at FROM raw_competitions
    UNION ALL SELECT 'raw_teams', _ingested_at FROM raw_teams
    UNION ALL SELECT 'raw_persons', _ingested_at FROM raw_persons
    UNION ALL SELECT 'raw_standings', _ingested_at FROM raw_standings
    UNION ALL SELECT 'raw_top_scorers', _ingested_at FROM raw_top_scorers
)
GROUP BY ALL

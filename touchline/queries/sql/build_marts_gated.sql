WITH last_areas AS (
    SELECT * FROM raw_areas QUALIFY row_number() OVER (PARTITION BY id ORDER BY _ingested_at DESC) = 1
), last_competitions AS (
    SELECT * FROM raw_competitions QUALIFY row_number() OVER (PARTITION BY id ORDER BY _ingested_at DESC) = 1
), last_matches AS (
    SELECT * FROM raw_matches QUALIFY row_number() OVER (PARTITION BY id ORDER BY _ingested_at DESC) = 1
), last_teams AS (
    SELECT * FROM raw_teams QUALIFY row_number() OVER (PARTITION BY id ORDER BY _ingested_at DESC) = 1
), last_persons AS (
    SELECT * FROM raw_persons QUALIFY row_number() OVER (PARTITION BY id ORDER BY _ingested_at DESC) = 1
), tested AS (
    WITH raw_areas AS (FROM last_areas), raw_competitions AS (FROM last_competitions),
        raw_matches AS (FROM last_matches), raw_teams AS (FROM last_teams), raw_persons AS (FROM last_persons)
    SELECT * FROM afresh(checked_rows)
), outcomes AS (
    SELECT model, count(DISTINCT (check_name, column_name)) FILTER (offends) AS failed, count(DISTINCT row_no) AS size,
        CASE WHEN model LIKE 'stg%' THEN []
            WHEN model = 'int_match_events' THEN ['stg_matches']
            WHEN model = 'fct_match_events' THEN ['stg_matches', 'int_match_events', 'fct_matches']
            WHEN model = 'int_competition_seasons' THEN ['stg_matches', 'stg_competitions']
            WHEN model = 'dim_seasons' THEN ['stg_matches', 'stg_competitions', 'int_competition_seasons']
            ELSE ['stg' || model[4:]] END AS upstream
    FROM declared_checks NATURAL LEFT JOIN tested
    GROUP BY model
), judged AS (
    SELECT *, list_has_any(upstream, coalesce(list(model) FILTER (failed > 0) OVER (), [])) AS skipped FROM outcomes
)
SELECT model, CASE WHEN skipped THEN 'skipped' WHEN failed > 0 THEN 'failed' ELSE 'built' END AS status,
    if(skipped, NULL, failed) AS failed_checks, if(skipped, NULL, size) AS row_count
FROM judged

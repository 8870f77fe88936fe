WITH all_areas AS (SELECT * FROM raw_areas UNION ALL SELECT * FROM ingest_areas),
all_competitions AS (SELECT * FROM raw_competitions UNION ALL SELECT * FROM ingest_competitions),
all_matches AS (SELECT * FROM raw_matches UNION ALL SELECT * FROM ingest_matches),
all_teams AS (SELECT * FROM raw_teams UNION ALL SELECT * FROM ingest_teams),
all_persons AS (SELECT * FROM raw_persons UNION ALL SELECT * FROM ingest_persons),
all_standings AS (SELECT * FROM raw_standings UNION ALL SELECT * EXCLUDE (entry_count) FROM ingest_standings),
all_scorers AS (SELECT * FROM raw_top_scorers UNION ALL SELECT * FROM ingest_top_scorers),
rebuilt AS (
    WITH raw_areas AS (FROM all_areas), raw_competitions AS (FROM all_competitions), raw_matches AS (FROM all_matches),
        raw_teams AS (FROM all_teams), raw_persons AS (FROM all_persons), raw_standings AS (FROM all_standings),
        raw_top_scorers AS (FROM all_scorers)
    SELECT * FROM afresh(mart_candidates)
), compared AS (
    SELECT model, count(*) FILTER (NOT later AND NOT quarantined) AS was,
        count(*) FILTER (later AND NOT quarantined) AS now, count(*) FILTER (later AND quarantined) AS held
    FROM (SELECT *, false AS later FROM mart_candidates UNION ALL SELECT *, true FROM rebuilt)
    GROUP BY model, content
)
SELECT model, sum(was)::BIGINT AS rows_before, count(*) FILTER (now > was) AS rows_added,
    count(*) FILTER (was > now) AS rows_removed, sum(now)::BIGINT AS rows_after, sum(held)::BIGINT AS quarantined_rows
FROM compared
GROUP BY ALL

WITH versions AS (
    SELECT *, true AS is_stored FROM newest_matches
    UNION ALL BY NAME
    SELECT *, false AS is_stored FROM landed_match_versions WHERE from_last = 1
), compared AS (
    SELECT *, (utc_date, status, matchday, stage, last_updated, attendance, venue,
        [json_sorted(nested, '$') FOR nested IN [area, competition, season, home_team, away_team, score,
            goals, bookings, substitutions, penalties, referees, odds]]) AS content
    FROM versions
)
SELECT l.id, if(s.id IS NULL, 'new', 'changed') AS change_kind, s.status AS old_status, l.status, l.utc_date,
    json_integer(l.score, '$.fullTime.home') AS home_score_full,
    json_integer(l.score, '$.fullTime.away') AS away_score_full, l._ingested_at
FROM compared l LEFT JOIN compared s ON s.id = l.id AND s.is_stored
WHERE NOT l.is_stored AND (s.id IS NULL OR (l._ingested_at > s._ingested_at AND l.content IS DISTINCT FROM s.content))

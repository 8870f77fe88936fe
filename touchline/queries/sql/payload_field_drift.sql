WITH fields AS (
    SELECT resource, fetched_at, unnest(json_keys(record)) AS field_name, unnest(json_type(record, '$.*')) AS kind
    FROM landed_records
    WHERE resource IN ('areas', 'competitions', 'matches', 'teams', 'persons') AND json_type(record) = 'OBJECT'
)
SELECT resource, field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(kind)
        ELSE 'number' END AS json_type,
    count(*) AS record_count, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    list_contains(CASE resource
        WHEN 'areas' THEN ['id', 'name', 'code', 'parentArea', 'childAreas']
        WHEN 'competitions' THEN ['id', 'name', 'code', 'type', 'emblem', 'lastUpdated', 'area', 'seasons',
            'currentSeason']
        WHEN 'matches' THEN ['id', 'utcDate', 'status', 'matchday', 'stage', 'lastUpdated', 'attendance', 'venue',
            'area', 'competition', 'season', 'homeTeam', 'awayTeam', 'score', 'goals', 'bookings', 'substitutions',
            'penalties', 'referees', 'odds']
        WHEN 'teams' THEN ['id', 'name', 'shortName', 'tla', 'address', 'website', 'founded', 'clubColors', 'venue',
            'lastUpdated', 'area', 'coach', 'runningCompetitions', 'squad', 'staff']
        ELSE ['id', 'name', 'firstName', 'lastName', 'dateOfBirth', 'nationality', 'position', 'shirtNumber',
            'lastUpdated', 'currentTeam'] END, field_name) AS is_stored
FROM fields
GROUP BY ALL

-- Every planned match record as a raw row, numbered from the first and from the last of its id.
SELECT id, json_time(record, '$.utcDate') AS utc_date, json_text(record, '$.status') AS status,
    json_integer(record, '$.matchday') AS matchday, json_text(record, '$.stage') AS stage,
    json_time(record, '$.lastUpdated') AS last_updated, json_integer(record, '$.attendance') AS attendance,
    json_text(record, '$.venue') AS venue,
    coalesce(record -> 'area', 'null')::VARCHAR AS area,
    coalesce(record -> 'competition', 'null')::VARCHAR AS competition,
    coalesce(record -> 'season', 'null')::VARCHAR AS season,
    coalesce(record -> 'homeTeam', 'null')::VARCHAR AS home_team,
    coalesce(record -> 'awayTeam', 'null')::VARCHAR AS away_team,
    coalesce(record -> 'score', 'null')::VARCHAR AS score,
    coalesce(record -> 'goals', '[]')::VARCHAR AS goals,
    coalesce(record -> 'bookings', '[]')::VARCHAR AS bookings,
    coalesce(record -> 'substitutions', '[]')::VARCHAR AS substitutions,
    coalesce(record -> 'penalties', '[]')::VARCHAR AS penalties,
    coalesce(record -> 'referees', '[]')::VARCHAR AS referees,
    coalesce(record -> 'odds', 'null')::VARCHAR AS odds,
    fetched_at AS _ingested_at, competition_code, season_year,
    row_number() OVER (PARTITION BY id ORDER BY fetched_at, response_id, place) AS from_first,
    row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, place DESC) AS from_last
FROM landed_records
WHERE resource = 'matches' AND is_planned AND id IS NOT NULL

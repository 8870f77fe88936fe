-- The first landed record of each planned competition.
SELECT id, json_text(record, '$.name') AS name, code, json_text(record, '$.type') AS type,
    json_text(record, '$.emblem') AS emblem, json_time(record, '$.lastUpdated') AS last_updated,
    coalesce(record -> 'area', 'null')::VARCHAR AS area,
    coalesce(record -> 'seasons', '[]')::VARCHAR AS seasons,
    coalesce(record -> 'currentSeason', 'null')::VARCHAR AS current_season,
    fetched_at AS _ingested_at
FROM landed_records JOIN plan_codes ON code = json_text(record, '$.code')
WHERE resource = 'competitions' AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, response_id, place) = 1

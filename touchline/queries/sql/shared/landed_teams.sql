-- The first planned record of each team, with its request.
SELECT id, json_text(record, '$.name') AS name, json_text(record, '$.shortName') AS short_name,
    json_text(record, '$.tla') AS tla, json_text(record, '$.address') AS address,
    json_text(record, '$.website') AS website, json_integer(record, '$.founded') AS founded,
    json_text(record, '$.clubColors') AS club_colors, json_text(record, '$.venue') AS venue,
    json_time(record, '$.lastUpdated') AS last_updated,
    coalesce(record -> 'area', 'null')::VARCHAR AS area,
    coalesce(record -> 'coach', 'null')::VARCHAR AS coach,
    coalesce(record -> 'runningCompetitions', '[]')::VARCHAR AS running_competitions,
    coalesce(record -> 'squad', '[]')::VARCHAR AS squad,
    coalesce(record -> 'staff', '[]')::VARCHAR AS staff,
    fetched_at AS _ingested_at, competition_code, season_year
FROM landed_records
WHERE resource = 'teams' AND is_planned AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, competition_code, season_year, response_id, place) = 1

-- The first landed detail record of each squad member.
SELECT id, json_text(record, '$.name') AS name, json_text(record, '$.firstName') AS first_name,
    json_text(record, '$.lastName') AS last_name, json_date(record, '$.dateOfBirth') AS date_of_birth,
    json_text(record, '$.nationality') AS nationality, json_text(record, '$.position') AS position,
    json_integer(record, '$.shirtNumber') AS shirt_number, json_time(record, '$.lastUpdated') AS last_updated,
    coalesce(record -> 'currentTeam', 'null')::VARCHAR AS current_team,
    fetched_at AS _ingested_at
FROM landed_records
WHERE resource = 'persons' AND id IN (SELECT person_id FROM squad_members)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, response_id) = 1

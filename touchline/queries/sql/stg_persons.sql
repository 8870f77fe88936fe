SELECT id AS person_id, name, first_name, last_name, date_of_birth, nationality, position,
    json_integer(current_team, '$.id') AS current_team_id, last_updated, _ingested_at
FROM raw_persons

SELECT person_id, name, date_of_birth, nationality, position
FROM stg_persons QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY _ingested_at DESC) = 1

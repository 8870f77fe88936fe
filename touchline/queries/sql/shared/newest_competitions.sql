-- The newest staging row of each competition.
SELECT * FROM stg_competitions QUALIFY row_number() OVER (PARTITION BY competition_id ORDER BY _ingested_at DESC) = 1

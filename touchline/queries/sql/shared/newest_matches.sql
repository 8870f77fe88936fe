-- The newest raw row of each match.
SELECT * FROM raw_matches QUALIFY row_number() OVER (PARTITION BY id ORDER BY _ingested_at DESC) = 1

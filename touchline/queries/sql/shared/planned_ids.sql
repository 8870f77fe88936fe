-- The id of each planned code that has one.
SELECT code AS competition_code, id AS competition_id
FROM landed_records JOIN plan_codes ON code = json_text(record, '$.code')
WHERE resource = 'competitions' AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1

-- The last landed table of each key, with its request's code.
SELECT competition_id, season_year, current_matchday AS matchday, json_text(record, '$.type') AS type,
    json_text(record, '$.stage') AS stage, json_text(record, '$.group') AS group_name,
    coalesce(record -> 'table', '[]')::VARCHAR AS table_rows,
    fetched_at AS _ingested_at, competition_code
FROM landed_records JOIN planned_ids USING (competition_code)
WHERE resource = 'standings' AND is_planned
QUALIFY row_number() OVER (
    PARTITION BY competition_id, season_year, matchday, type, stage, group_name
    ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1

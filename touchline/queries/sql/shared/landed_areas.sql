-- The first landed record of each area.
SELECT id, json_text(record, '$.name') AS name, json_text(record, '$.code') AS code,
    coalesce(record -> 'parentArea', 'null')::VARCHAR AS parent_area,
    coalesce(record -> 'childAreas', '[]')::VARCHAR AS child_areas,
    fetched_at AS _ingested_at
FROM landed_records
WHERE resource = 'areas' AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, response_id, place) = 1

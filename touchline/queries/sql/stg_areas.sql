SELECT id AS area_id, name, code, json_integer(parent_area, '$.id') AS parent_area_id,
    json_text(parent_area, '$.name') AS parent_area_name, _ingested_at
FROM raw_areas

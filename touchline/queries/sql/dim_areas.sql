SELECT DISTINCT * EXCLUDE (parent_area_name, _ingested_at) FROM stg_areas

WITH RECURSIVE tree AS (
    SELECT area_id, name,
        if(parent_area_id IN (SELECT id FROM raw_areas), parent_area_id, NULL) AS parent
    FROM stg_areas QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY _ingested_at DESC) = 1
), climbed AS (
    SELECT [area_id] AS path FROM tree
    UNION ALL
    SELECT path || [parent] FROM climbed JOIN tree ON area_id = path[-1] WHERE NOT list_contains(path, parent)
)
SELECT path[1] AS area_id, tree.area_id AS ancestor_id, name AS ancestor_name, len(path) - 1 AS distance,
    parent IS NULL AS is_root
FROM climbed JOIN tree ON tree.area_id = path[-1]

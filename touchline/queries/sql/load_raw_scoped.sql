WITH teams AS (
    SELECT * FROM landed_records
    WHERE resource = 'teams' AND is_planned AND competition_code = 'PL' AND season_year = 2025
), members AS (
    SELECT json_integer(member, '$.id') AS id FROM (SELECT unnest(json_items(record, '$.squad')) AS member FROM teams)
), unseen AS (
    SELECT * FROM teams ANTI JOIN raw_teams USING (id) WHERE id IS NOT NULL
    UNION ALL
    SELECT * FROM landed_records SEMI JOIN members USING (id) ANTI JOIN raw_persons USING (id)
    WHERE resource = 'persons' AND id <> 0
)
SELECT 'raw_' || resource AS table_name, id, json_text(record, '$.name') AS name, fetched_at AS _ingested_at
FROM unseen
QUALIFY row_number() OVER (PARTITION BY resource, id ORDER BY fetched_at, response_id, place) = 1

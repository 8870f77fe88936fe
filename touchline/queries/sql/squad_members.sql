SELECT competition_code, season_year, id AS team_id, json_integer(member, '$.id') AS person_id,
    count(DISTINCT response_id) AS response_count, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (
    SELECT * EXCLUDE (record), unnest(json_items(record, '$.squad')) AS member
    FROM landed_records WHERE resource = 'teams' AND is_planned
)
WHERE person_id <> 0
GROUP BY ALL

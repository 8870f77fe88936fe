WITH items AS (
    SELECT id, 'GOAL' AS event_type, unnest(json_items(goals, '$')) AS item FROM newest_matches
    UNION ALL SELECT id, 'BOOKING', unnest(json_items(bookings, '$')) FROM newest_matches
    UNION ALL SELECT id, 'SUBSTITUTION', unnest(json_items(substitutions, '$')) FROM newest_matches
), typed AS (
    SELECT id AS match_id, event_type, json_integer(item, '$.minute') AS minute,
        CASE event_type WHEN 'GOAL' THEN json_integer(item, '$.scorer.id')
            WHEN 'BOOKING' THEN json_integer(item, '$.player.id')
            ELSE json_integer(item, '$.playerIn.id') END AS person_id,
        json_integer(item, '$.team.id') AS team_id,
        CASE event_type WHEN 'GOAL' THEN json_text(item, '$.type') WHEN 'BOOKING' THEN json_text(item, '$.card')
            ELSE 'Substitution' END AS detail,
        CASE event_type WHEN 'GOAL' THEN json_integer(item, '$.assist.id')
            WHEN 'SUBSTITUTION' THEN json_integer(item, '$.playerOut.id') END AS additional_person_id
    FROM items
)
SELECT hashed_key(match_id, event_type, minute, person_id) AS event_id, * FROM typed

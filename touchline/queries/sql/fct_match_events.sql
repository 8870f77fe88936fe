SELECT if(occurrence = 1, event_id, event_id || '-' || occurrence) AS event_id, * EXCLUDE (event_id, occurrence)
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY event_id ORDER BY team_id NULLS FIRST, detail NULLS FIRST, additional_person_id NULLS FIRST
    ) AS occurrence
    FROM int_match_events
)

WITH officials AS (
    SELECT id AS match_id,
        list_aggregate([json_text(referee, '$.name') FOR referee IN json_items(referees, '$')], 'string_agg', ', ')
            AS referee_names
    FROM newest_matches
)
SELECT match_id,
    if(event_id IS NULL, 0, row_number() OVER (
        PARTITION BY match_id ORDER BY minute, event_type, e.person_id, team_id, detail, additional_person_id
    )) AS event_no,
    status, home_score_full, away_score_full, referee_names AS referees, event_type, minute, team_id, detail,
    e.person_id, person.name AS person_name, additional_person_id, other.name AS additional_person_name
FROM fct_matches JOIN officials USING (match_id) LEFT JOIN int_match_events e USING (match_id)
LEFT JOIN dim_persons person ON person.person_id = e.person_id
LEFT JOIN dim_persons other ON other.person_id = additional_person_id

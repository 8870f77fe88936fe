WITH teams AS (
    SELECT * FROM raw_teams QUALIFY row_number() OVER (PARTITION BY id ORDER BY _ingested_at DESC) = 1
), events AS (
    SELECT unnest(flatten([json_items(listed, '$') FOR listed IN [goals, bookings, substitutions, penalties]])) AS event,
        _ingested_at
    FROM newest_matches
), named AS (
    SELECT json_at(coach, '$') AS person, 'coach' AS role, _ingested_at FROM teams
    UNION ALL SELECT unnest(json_items(staff, '$')), 'coach', _ingested_at FROM teams
    UNION ALL SELECT unnest(json_items(squad, '$')), 'player', _ingested_at FROM teams
    UNION ALL SELECT unnest(json_items(referees, '$')), 'referee', _ingested_at FROM newest_matches
    UNION ALL
    SELECT unnest(json_extract(event, ['$.scorer', '$.assist', '$.player', '$.playerIn', '$.playerOut'])), 'player',
        _ingested_at
    FROM events
), mentions AS (
    SELECT person_id, json_text(person, '$.name') AS name, json_date(person, '$.dateOfBirth') AS date_of_birth,
        json_text(person, '$.nationality') AS nationality, json_text(person, '$.position') AS position, role, _ingested_at
    FROM (
        SELECT json_integer(person, '$.id') AS person_id, * FROM named
        UNION ALL SELECT player_id, json_at(player, '$'), 'player', _ingested_at FROM raw_top_scorers
    )
    UNION ALL SELECT *, 'detail', 'infinity'::TIMESTAMP FROM dim_persons
)
SELECT person_id, any_value(name ORDER BY _ingested_at DESC, name DESC) AS name,
    any_value(date_of_birth ORDER BY _ingested_at DESC, date_of_birth DESC) AS date_of_birth,
    any_value(nationality ORDER BY _ingested_at DESC, nationality DESC) AS nationality,
    any_value(position ORDER BY _ingested_at DESC, position DESC) AS position,
    bool_or(role = 'detail') AS has_detail, bool_or(role = 'player') AS is_player,
    bool_or(role = 'coach') AS is_coach, bool_or(role = 'referee') AS is_referee
FROM mentions
WHERE person_id <> 0
GROUP BY person_id

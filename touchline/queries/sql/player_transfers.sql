SELECT person_id, lag(current_team_id) OVER loads AS from_team_id, current_team_id AS to_team_id,
    lag(_ingested_at) OVER loads AS last_seen_before, _ingested_at AS first_seen_after
FROM stg_persons WHERE current_team_id IS NOT NULL
WINDOW loads AS (PARTITION BY person_id ORDER BY _ingested_at)
QUALIFY from_team_id <> to_team_id

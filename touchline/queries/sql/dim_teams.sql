SELECT * EXCLUDE (area_name, last_updated, _ingested_at)
FROM stg_teams QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY _ingested_at DESC) = 1

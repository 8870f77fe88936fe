SELECT * EXCLUDE (competition_code, season_start_date, home_team_name, away_team_name,
    goals, bookings, substitutions, referees, _ingested_at)
FROM stg_matches QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY _ingested_at DESC) = 1

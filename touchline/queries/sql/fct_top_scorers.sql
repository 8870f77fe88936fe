SELECT hashed_key(competition_id, season_year, person_id) AS scorer_id, * EXCLUDE (person_name, team_name, _ingested_at)
FROM stg_top_scorers

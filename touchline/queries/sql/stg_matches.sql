SELECT id AS match_id, json_integer(competition, '$.id') AS competition_id,
    json_text(competition, '$.code') AS competition_code,
    json_date(season, '$.startDate') AS season_start_date, json_year(season, '$.startDate') AS season_year,
    matchday, stage, status, utc_date,
    json_integer(home_team, '$.id') AS home_team_id, json_text(home_team, '$.name') AS home_team_name,
    json_integer(away_team, '$.id') AS away_team_id, json_text(away_team, '$.name') AS away_team_name,
    json_integer(score, '$.fullTime.home') AS home_score_full,
    json_integer(score, '$.fullTime.away') AS away_score_full,
    json_integer(score, '$.halfTime.home') AS home_score_half,
    json_integer(score, '$.halfTime.away') AS away_score_half,
    json_text(score, '$.winner') AS winner, goals, bookings, substitutions, referees, _ingested_at
FROM raw_matches

-- The match fact's columns for every landed version, beside its request.
SELECT id AS match_id, json_integer(competition, '$.id') AS competition_id,
    json_year(season, '$.startDate') AS season_year, matchday, stage, status, utc_date,
    json_integer(home_team, '$.id') AS home_team_id, json_integer(away_team, '$.id') AS away_team_id,
    json_integer(score, '$.fullTime.home') AS home_score_full,
    json_integer(score, '$.fullTime.away') AS away_score_full,
    json_integer(score, '$.halfTime.home') AS home_score_half,
    json_integer(score, '$.halfTime.away') AS away_score_half,
    json_text(score, '$.winner') AS winner,
    len(json_items(goals, '$')) + len(json_items(bookings, '$')) + len(json_items(substitutions, '$')) AS event_count,
    _ingested_at, competition_code AS request_code, v.season_year AS request_season, from_first, from_last
FROM landed_match_versions v

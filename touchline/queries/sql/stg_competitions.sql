SELECT id AS competition_id, name, code, type,
    json_integer(area, '$.id') AS area_id, json_text(area, '$.name') AS area_name,
    json_integer(current_season, '$.id') AS current_season_id,
    json_date(current_season, '$.startDate') AS current_season_start_date,
    json_date(current_season, '$.endDate') AS current_season_end_date, last_updated, _ingested_at
FROM raw_competitions

SELECT id AS team_id, name, short_name, tla,
    json_integer(area, '$.id') AS area_id, json_text(area, '$.name') AS area_name,
    founded, club_colors, venue, last_updated, _ingested_at
FROM raw_teams

-- The last landed totals of each listed scorer, with the request's code.
SELECT competition_id, season_year, json_integer(record, '$.player.id') AS player_id,
    json_integer(record, '$.goals') AS goals, json_integer(record, '$.assists') AS assists,
    json_integer(record, '$.penalties') AS penalties,
    coalesce(record -> 'player', 'null')::VARCHAR AS player,
    coalesce(record -> 'team', 'null')::VARCHAR AS team,
    fetched_at AS _ingested_at, competition_code
FROM landed_records JOIN planned_ids USING (competition_code)
WHERE resource = 'top_scorers' AND is_planned AND place <= 50 AND player_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY competition_id, season_year, player_id ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1

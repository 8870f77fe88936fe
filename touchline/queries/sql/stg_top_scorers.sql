SELECT competition_id, season_year, player_id AS person_id, json_text(player, '$.name') AS person_name,
    json_integer(team, '$.id') AS team_id, json_text(team, '$.name') AS team_name,
    goals, assists, penalties, _ingested_at
FROM raw_top_scorers
QUALIFY row_number() OVER (
    PARTITION BY competition_id, season_year, person_id
    ORDER BY _ingested_at DESC, goals DESC, person_name DESC, team_id DESC, team_name DESC,
        assists DESC, penalties DESC) = 1

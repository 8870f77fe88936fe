-- One row per entry of every loaded league table.
SELECT competition_id, season_year, matchday, type, stage, group_name, json_integer(entry, '$.position') AS position,
    json_integer(entry, '$.team.id') AS team_id, json_text(entry, '$.team.name') AS team_name,
    json_integer(entry, '$.points') AS points, json_integer(entry, '$.playedGames') AS played_games,
    json_integer(entry, '$.won') AS won, json_integer(entry, '$.draw') AS drawn, json_integer(entry, '$.lost') AS lost,
    json_integer(entry, '$.goalsFor') AS goals_for, json_integer(entry, '$.goalsAgainst') AS goals_against,
    json_integer(entry, '$.goalDifference') AS goal_difference, _ingested_at
FROM (SELECT * EXCLUDE (table_rows), unnest(json_items(table_rows, '$')) AS entry FROM raw_standings)

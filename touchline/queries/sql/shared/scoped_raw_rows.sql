-- The scope, load key and load time of every raw row that belongs to a competition.
SELECT 'raw_matches' AS table_name, competition_id, season_year, json_array(match_id) AS load_key, _ingested_at
FROM stg_matches
UNION ALL
SELECT 'raw_standings', competition_id, season_year, json_array(season_year, matchday, type), _ingested_at
FROM raw_standings
UNION ALL
SELECT 'raw_top_scorers', competition_id, season_year, json_array(season_year, player_id), _ingested_at
FROM raw_top_scorers

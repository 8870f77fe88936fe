-- Every row of the 18 models, as a JSON object.
SELECT 'stg_areas' AS model, to_json(m) AS content FROM stg_areas m
UNION ALL SELECT 'stg_competitions', to_json(m) FROM stg_competitions m
UNION ALL SELECT 'stg_matches', to_json(m) FROM stg_matches m
UNION ALL SELECT 'stg_teams', to_json(m) FROM stg_teams m
UNION ALL SELECT 'stg_persons', to_json(m) FROM stg_persons m
UNION ALL SELECT 'stg_standings', to_json(m) FROM stg_standings m
UNION ALL SELECT 'stg_top_scorers', to_json(m) FROM stg_top_scorers m
UNION ALL SELECT 'int_match_events', to_json(m) FROM int_match_events m
UNION ALL SELECT 'int_competition_seasons', to_json(m) FROM int_competition_seasons m
UNION ALL SELECT 'dim_areas', to_json(m) FROM dim_areas m
UNION ALL SELECT 'dim_competitions', to_json(m) FROM dim_competitions m
UNION ALL SELECT 'dim_teams', to_json(m) FROM dim_teams m
UNION ALL SELECT 'dim_persons', to_json(m) FROM dim_persons m
UNION ALL SELECT 'dim_seasons', to_json(m) FROM dim_seasons m
UNION ALL SELECT 'fct_matches', to_json(m) FROM fct_matches m
UNION ALL SELECT 'fct_standings', to_json(m) FROM fct_standings m
UNION ALL SELECT 'fct_top_scorers', to_json(m) FROM fct_top_scorers m
UNION ALL SELECT 'fct_match_events', to_json(m) FROM fct_match_events m

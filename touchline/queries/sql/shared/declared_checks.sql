-- The 69 checks: per model its key, its other filled columns and its enumerated columns.
WITH declared (model, key, filled, enumerated) AS (VALUES
    ('stg_areas', ['area_id'], [], []),
    ('stg_competitions', ['competition_id'], [], ['type']),
    ('stg_matches', ['match_id'], [], ['status', 'stage', 'winner']),
    ('stg_teams', ['team_id'], [], []),
    ('stg_persons', ['person_id'], [], ['position']),
    ('stg_standings', ['competition_id', 'season_year', 'matchday', 'type', 'team_id'], [], ['type']),
    ('stg_top_scorers', ['competition_id', 'season_year', 'person_id'], [], []),
    ('int_match_events', ['event_id'], ['event_type', 'match_id'], ['event_type']),
    ('int_competition_seasons', ['competition_id', 'season_year'], [], []),
    ('dim_areas', ['area_id'], [], []),
    ('dim_competitions', ['competition_id'], [], []),
    ('dim_teams', ['team_id'], [], []),
    ('dim_persons', ['person_id'], [], []),
    ('dim_seasons', ['season_key'], ['competition_id', 'season_year'], []),
    ('fct_matches', ['match_id'], ['competition_id'], ['status', 'stage', 'winner']),
    ('fct_standings', ['standing_id'], ['competition_id', 'season_year', 'team_id', 'type'], ['type']),
    ('fct_top_scorers', ['scorer_id'], ['competition_id', 'season_year', 'person_id'], []),
    ('fct_match_events', ['event_id'], ['match_id', 'event_type'], ['event_type'])
)
SELECT model, if(len(key) = 1, 'unique', 'unique_combination') AS check_name, array_to_string(key, ',') AS column_name
FROM declared
UNION ALL SELECT model, 'not_null', unnest(key || filled) FROM declared
UNION ALL SELECT model, 'accepted_values', unnest(enumerated) FROM declared

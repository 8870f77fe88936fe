-- Every model row under each check of its model, with whether it offends. Three checks apply to quarantine only.
WITH checks AS (
    SELECT *, true AS is_declared FROM declared_checks
    UNION ALL VALUES ('dim_competitions', 'accepted_values', 'type', false),
        ('dim_persons', 'accepted_values', 'position', false), ('fct_standings', 'not_null', 'matchday', false)
), valued AS (
    SELECT *, [json_extract_string(content, part) FOR part IN string_split(column_name, ',')] AS found,
        CASE WHEN column_name = 'status' THEN ['SCHEDULED', 'TIMED', 'LIVE', 'IN_PLAY', 'PAUSED', 'FINISHED',
                'AWARDED', 'POSTPONED', 'SUSPENDED', 'CANCELLED']
            WHEN column_name = 'stage' THEN ['REGULAR_SEASON', 'LEAGUE_STAGE', 'GROUP_STAGE', 'PLAYOFFS', 'LAST_32',
                'LAST_16', 'QUARTER_FINALS', 'SEMI_FINALS', 'THIRD_PLACE', 'FINAL']
            WHEN column_name = 'winner' THEN ['HOME_TEAM', 'AWAY_TEAM', 'DRAW']
            WHEN column_name = 'position' THEN ['Goalkeeper', 'Defence', 'Centre-Back', 'Right-Back', 'Left-Back',
                'Midfield', 'Central Midfield', 'Defensive Midfield', 'Attacking Midfield', 'Left Midfield',
                'Right Midfield', 'Offence', 'Centre-Forward', 'Right Winger', 'Left Winger']
            WHEN column_name = 'event_type' THEN ['GOAL', 'BOOKING', 'SUBSTITUTION']
            WHEN model LIKE '%standings' THEN ['TOTAL', 'HOME', 'AWAY']
            ELSE ['LEAGUE', 'CUP'] END AS accepted
    FROM (SELECT *, row_number() OVER () AS row_no FROM model_rows) JOIN checks USING (model)
)
SELECT * EXCLUDE (accepted), CASE check_name
    WHEN 'not_null' THEN found[1] IS NULL
    WHEN 'accepted_values' THEN found[1] IS NOT NULL AND NOT list_contains(accepted, found[1])
    ELSE count(*) OVER (PARTITION BY model, check_name, column_name, found) > 1
        AND (check_name = 'unique_combination' OR found[1] IS NOT NULL) END AS offends
FROM valued

SELECT * FROM table_entries
QUALIFY row_number() OVER (
    PARTITION BY competition_id, season_year, matchday, type, team_id
    ORDER BY _ingested_at DESC, played_games DESC, stage DESC, group_name DESC, position DESC, team_name DESC,
        points DESC, won DESC, drawn DESC, lost DESC, goals_for DESC, goals_against DESC, goal_difference DESC) = 1

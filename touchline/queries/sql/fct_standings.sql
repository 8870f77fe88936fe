SELECT hashed_key(competition_id, season_year, matchday, type, team_id) AS standing_id,
    competition_id, season_year, matchday, type, team_id, position, points, played_games, won, drawn, lost,
    goals_for, goals_against, goal_difference
FROM stg_standings

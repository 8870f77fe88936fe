SELECT competition_id, c.name AS competition_name, season_year, matchday, s.type, position, team_id,
    t.name AS team_name, played_games, won, drawn, lost, goals_for, goals_against, goal_difference, points
FROM fct_standings s LEFT JOIN dim_competitions c USING (competition_id) LEFT JOIN dim_teams t USING (team_id)
QUALIFY rank() OVER (PARTITION BY competition_id, season_year ORDER BY matchday DESC) = 1

SELECT competition_id, season_year, team_id, played, points, goals_for, goals_against FROM team_season_stats

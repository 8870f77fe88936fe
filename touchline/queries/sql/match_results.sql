SELECT match_id, league.name AS competition_name, league.code AS competition_code, season_year, matchday, stage,
    utc_date, status, hosts.name AS home_team_name, guests.name AS away_team_name,
    home_score_full, away_score_full, home_score_half, away_score_half, winner
FROM fct_matches JOIN dim_competitions league USING (competition_id)
JOIN dim_teams hosts ON hosts.team_id = home_team_id JOIN dim_teams guests ON guests.team_id = away_team_id
WHERE status = 'FINISHED'

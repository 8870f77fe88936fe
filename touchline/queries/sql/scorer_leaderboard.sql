SELECT competition_id, season_year,
    rank() OVER (PARTITION BY competition_id, season_year ORDER BY goals DESC) AS goal_rank,
    person_id, p.name AS person_name, team_id, t.name AS team_name, goals, assists, penalties
FROM fct_top_scorers LEFT JOIN dim_persons p USING (person_id) LEFT JOIN dim_teams t USING (team_id)

SELECT competition_id, season_year, team_id, name AS team_name, count(*) AS played,
    count(*) FILTER (result = 'W') AS won, count(*) FILTER (result = 'D') AS drawn,
    count(*) FILTER (result = 'L') AS lost, sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against,
    sum(scored - conceded)::BIGINT AS goal_difference, sum(points)::BIGINT AS points,
    count(*) FILTER (conceded = 0) AS clean_sheets
FROM match_sides LEFT JOIN dim_teams USING (team_id)
GROUP BY ALL

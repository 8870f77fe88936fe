SELECT competition_id, season_year, team_id, matchday, position, points, lag(matchday) OVER so_far AS previous_matchday,
    lag(position) OVER so_far - position AS places_gained, points - lag(points) OVER so_far AS points_gained,
    min(position) OVER so_far AS best_position
FROM fct_standings WHERE type = 'TOTAL' AND matchday IS NOT NULL AND team_id IS NOT NULL
WINDOW so_far AS (PARTITION BY competition_id, season_year, team_id ORDER BY matchday)

WITH dated AS (
    SELECT * FROM match_sides WHERE matchday IS NOT NULL
), totals AS (
    SELECT competition_id, season_year, d.matchday, team_id, count(*) FILTER (s.matchday <= d.matchday) AS played,
        sum(if(s.matchday <= d.matchday, points, 0))::BIGINT AS points,
        sum(if(s.matchday <= d.matchday, scored, 0))::BIGINT AS goals_for,
        sum(if(s.matchday <= d.matchday, scored - conceded, 0))::BIGINT AS goal_difference
    FROM (SELECT DISTINCT competition_id, season_year, matchday FROM dated) d
    JOIN dated s USING (competition_id, season_year)
    GROUP BY ALL
)
SELECT competition_id, season_year, matchday, team_id,
    row_number() OVER (
        PARTITION BY competition_id, season_year, matchday
        ORDER BY points DESC, goal_difference DESC, goals_for DESC, team_id) AS position,
    played, points, goals_for, goal_difference
FROM totals

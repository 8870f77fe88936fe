WITH latest AS (
    SELECT * FROM fct_standings WHERE type = 'TOTAL' AND team_id IS NOT NULL
    QUALIFY matchday = max(matchday) OVER (PARTITION BY competition_id, season_year, team_id)
), compared AS (
    SELECT t.competition_id, t.season_year, t.team_id, t.matchday,
        t.played_games AS reported_played, count(s.match_id) AS computed_played,
        t.points AS reported_points, coalesce(sum(s.points), 0)::BIGINT AS computed_points,
        t.goal_difference AS reported_goal_difference,
        coalesce(sum(scored - conceded), 0)::BIGINT AS computed_goal_difference
    FROM latest t LEFT JOIN match_sides s ON s.competition_id = t.competition_id AND s.season_year = t.season_year
        AND s.team_id = t.team_id AND s.matchday <= t.matchday
    GROUP BY ALL
)
SELECT *, (reported_played = computed_played AND reported_points = computed_points
    AND reported_goal_difference = computed_goal_difference) IS TRUE AS agrees
FROM compared

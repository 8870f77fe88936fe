WITH counted AS (
    SELECT m.match_id, home_score_full, away_score_full, winner, count(event_id) AS goal_events,
        count(*) FILTER (team_id = home_team_id) AS home_goal_events,
        count(*) FILTER (team_id = away_team_id) AS away_goal_events
    FROM played_matches m LEFT JOIN int_match_events e ON e.match_id = m.match_id AND event_type = 'GOAL'
    GROUP BY ALL
)
SELECT match_id,
    CASE WHEN goal_events = 0 AND (home_score_full, away_score_full) <> (0, 0) THEN 'no_goal_events'
        WHEN (home_goal_events, away_goal_events) <> (home_score_full, away_score_full) THEN 'goal_count'
        WHEN home_score_full > away_score_full AND winner IS DISTINCT FROM 'HOME_TEAM' THEN 'winner'
        WHEN home_score_full < away_score_full AND winner IS DISTINCT FROM 'AWAY_TEAM' THEN 'winner' END AS problem,
    home_score_full, away_score_full, home_goal_events, away_goal_events, winner
FROM counted WHERE problem IS NOT NULL

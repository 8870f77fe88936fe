SELECT team_id AS team_a_id, opponent_id AS team_b_id, count(*) AS meetings, count(*) FILTER (result = 'W') AS a_wins,
    count(*) FILTER (result = 'D') AS draws, count(*) FILTER (result = 'L') AS b_wins,
    sum(scored)::BIGINT AS a_goals, sum(conceded)::BIGINT AS b_goals,
    first(match_id ORDER BY utc_date DESC, match_id DESC) AS last_match_id
FROM match_sides WHERE team_id < opponent_id
GROUP BY ALL

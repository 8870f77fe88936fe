-- Each played match from the view of each of its teams.
SELECT *, ['L', 'D', 'W'][sign(scored - conceded) + 2] AS result, [0, 1, 3][sign(scored - conceded) + 2] AS points
FROM (
    SELECT match_id, competition_id, season_year, matchday, utc_date,
        unnest([home_team_id, away_team_id]) AS team_id, unnest([away_team_id, home_team_id]) AS opponent_id,
        unnest([home_score_full, away_score_full]) AS scored, unnest([away_score_full, home_score_full]) AS conceded
    FROM played_matches
)

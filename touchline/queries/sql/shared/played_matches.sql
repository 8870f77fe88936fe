-- Finished matches between two different teams, with a full-time score.
SELECT * FROM fct_matches
WHERE status = 'FINISHED' AND home_team_id <> away_team_id
    AND home_score_full IS NOT NULL AND away_score_full IS NOT NULL

-- The events of finished matches, with the match's competition and season.
SELECT e.*, competition_id, season_year
FROM int_match_events e JOIN fct_matches USING (match_id)
WHERE status = 'FINISHED'

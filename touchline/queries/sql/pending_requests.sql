SELECT due.*, count(response_id) AS attempts, max(fetched_at) AS last_attempt_at,
    first(status ORDER BY fetched_at DESC, response_id DESC) AS last_status
FROM (
    SELECT unnest(['matches', 'teams', 'standings', 'top_scorers']) AS resource, competition_code, season_year
    FROM resolve_scopes WHERE status = 'ready'
    UNION ALL SELECT 'competition_detail', code, NULL FROM plan_codes
    UNION ALL SELECT unnest(['areas', 'competitions']), NULL, NULL
) due
LEFT JOIN scan_responses tried ON tried.resource = due.resource
    AND (due.competition_code IS NULL OR tried.competition_code = due.competition_code)
    AND (due.season_year IS NULL OR tried.season_year = due.season_year)
GROUP BY ALL
HAVING count(*) FILTER (status = 'readable') = 0

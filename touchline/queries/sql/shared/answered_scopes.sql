-- The table scopes that have a response, and whether any of those is readable.
SELECT 'raw_' || resource AS table_name, competition_id, season_year, bool_or(status = 'readable') AS replaced
FROM judged_responses JOIN planned_ids USING (competition_code)
WHERE resource IN ('matches', 'standings', 'top_scorers') AND season_year >= 2022
GROUP BY ALL

SELECT response_id, resource, competition_code, season_year, fetched_at, copies, status, len(records) AS record_count
FROM judged_responses

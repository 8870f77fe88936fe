SELECT fct_matches.*, coalesce(events, 0) AS event_count, false AS is_new
FROM fct_matches LEFT JOIN (SELECT match_id, count(*) AS events FROM int_match_events GROUP BY ALL) USING (match_id)
UNION ALL
SELECT * EXCLUDE (_ingested_at, request_code, request_season, from_first, from_last), true
FROM landed_match_facts ANTI JOIN fct_matches USING (match_id)
WHERE from_first = 1

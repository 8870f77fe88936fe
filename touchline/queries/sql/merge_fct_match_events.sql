WITH early_rows AS (
    SELECT * FROM raw_matches WHERE _ingested_at < '2025-12-01'
), first_build AS (
    WITH raw_matches AS (SELECT * FROM early_rows) SELECT * FROM afresh(fct_match_events)
)
SELECT *, CASE WHEN event_id NOT IN (SELECT event_id FROM first_build) THEN 'inserted'
    WHEN match_id IN (SELECT id FROM raw_matches WHERE _ingested_at >= '2025-12-01') THEN 'updated'
    ELSE 'kept' END AS merge_action
FROM fct_match_events
UNION ALL
SELECT *, 'deleted' FROM first_build ANTI JOIN fct_match_events USING (event_id)

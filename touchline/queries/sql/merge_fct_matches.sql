SELECT f.*, CASE WHEN min(r._ingested_at) >= '2025-12-01' THEN 'inserted'
    WHEN max(r._ingested_at) < '2025-12-01' THEN 'kept' ELSE 'updated' END AS merge_action
FROM fct_matches f JOIN raw_matches r ON r.id = f.match_id
GROUP BY ALL

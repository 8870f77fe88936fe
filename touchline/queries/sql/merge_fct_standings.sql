SELECT f.*, CASE WHEN min(r._ingested_at) >= '2025-12-01' THEN 'inserted'
    WHEN max(r._ingested_at) < '2025-12-01' THEN 'kept' ELSE 'updated' END AS merge_action
FROM fct_standings f
JOIN table_entries r ON f.standing_id = hashed_key(r.competition_id, r.season_year, r.matchday, r.type, r.team_id)
GROUP BY ALL

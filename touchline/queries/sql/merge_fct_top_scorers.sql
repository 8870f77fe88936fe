SELECT f.*, CASE WHEN min(r._ingested_at) >= '2025-12-01' THEN 'inserted'
    WHEN max(r._ingested_at) < '2025-12-01' THEN 'kept' ELSE 'updated' END AS merge_action
FROM fct_top_scorers f JOIN raw_top_scorers r ON f.scorer_id = hashed_key(r.competition_id, r.season_year, r.player_id)
GROUP BY ALL

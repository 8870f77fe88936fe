WITH stored AS (
    SELECT * FROM raw_standings
    QUALIFY rank() OVER (
        PARTITION BY competition_id, season_year, matchday, type, stage, group_name ORDER BY _ingested_at DESC) = 1
)
SELECT l.* EXCLUDE (competition_code), len(json_items(l.table_rows, '$')) AS entry_count
FROM landed_standings l
WHERE NOT EXISTS (
    SELECT 1 FROM stored s
    WHERE s.competition_id = l.competition_id AND s.season_year = l.season_year
        AND (s.matchday, s.type, s.stage, s.group_name) IS NOT DISTINCT FROM (l.matchday, l.type, l.stage, l.group_name)
        AND (s._ingested_at >= l._ingested_at OR json_sorted(s.table_rows, '$') = json_sorted(l.table_rows, '$'))
)

WITH stored AS (
    SELECT * FROM raw_top_scorers
    QUALIFY rank() OVER (PARTITION BY competition_id, season_year, player_id ORDER BY _ingested_at DESC) = 1
)
SELECT l.* EXCLUDE (competition_code)
FROM landed_scorers l
WHERE NOT EXISTS (
    SELECT 1 FROM stored s
    WHERE s.competition_id = l.competition_id AND s.season_year = l.season_year AND s.player_id = l.player_id
        AND (s._ingested_at >= l._ingested_at
            OR (s.goals, s.assists, s.penalties, json_sorted(s.player, '$'), json_sorted(s.team, '$'))
                IS NOT DISTINCT FROM
                (l.goals, l.assists, l.penalties, json_sorted(l.player, '$'), json_sorted(l.team, '$')))
)

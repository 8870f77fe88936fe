WITH known AS (
    SELECT match_id, s.team_id, s.matchday, s.position, s.points
    FROM fct_matches m JOIN stg_standings s USING (competition_id, season_year)
    WHERE s.type = 'TOTAL' AND s.team_id IN (home_team_id, away_team_id) AND s._ingested_at < m.utc_date
    QUALIFY row_number() OVER (PARTITION BY match_id, s.team_id ORDER BY s._ingested_at DESC, s.matchday DESC) = 1
)
SELECT m.match_id, utc_date, h.matchday AS home_table_matchday, h.position AS home_position, h.points AS home_points,
    a.matchday AS away_table_matchday, a.position AS away_position, a.points AS away_points
FROM fct_matches m
LEFT JOIN known h ON h.match_id = m.match_id AND h.team_id = home_team_id
LEFT JOIN known a ON a.match_id = m.match_id AND a.team_id = away_team_id

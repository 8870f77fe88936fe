WITH surviving AS (
    SELECT match_id AS id FROM stg_matches
    ANTI JOIN (SELECT * FROM answered_scopes WHERE replaced AND table_name = 'raw_matches')
        USING (competition_id, season_year)
), inserted AS (
    SELECT 'raw_matches' AS table_name, competition_id, season_year
    FROM landed_match_versions JOIN planned_ids USING (competition_code) ANTI JOIN surviving USING (id)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY from_last) = 1
    UNION ALL SELECT 'raw_standings', competition_id, season_year FROM landed_standings
    UNION ALL SELECT 'raw_top_scorers', competition_id, season_year FROM landed_scorers
)
SELECT table_name, competition_id, season_year, if(replaced, 'replaced', 'kept') AS outcome,
    if(replaced, coalesce(stored, 0), 0) AS rows_deleted, coalesce(added, 0) AS rows_inserted
FROM answered_scopes
NATURAL LEFT JOIN (SELECT table_name, competition_id, season_year, count(*) AS stored FROM scoped_raw_rows GROUP BY ALL)
NATURAL LEFT JOIN (SELECT *, count(*) AS added FROM inserted GROUP BY ALL)

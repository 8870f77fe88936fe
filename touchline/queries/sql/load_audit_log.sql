WITH scoped AS (
    SELECT response_id, place, resource, competition_code, season_year, fetched_at, competition_id,
        CASE resource WHEN 'standings' THEN NULL WHEN 'top_scorers' THEN json_integer(record, '$.player.id')
            ELSE id END AS record_id,
        CASE resource WHEN 'areas' THEN true
            WHEN 'competitions' THEN json_text(record, '$.code') IN (SELECT code FROM plan_codes)
            WHEN 'persons' THEN id IN (SELECT person_id FROM squad_members)
            ELSE is_planned AND (resource IN ('matches', 'teams') OR competition_id IS NOT NULL) END AS is_wanted,
        CASE resource WHEN 'top_scorers' THEN json_array(competition_id, season_year, record_id)
            WHEN 'standings' THEN json_array(competition_id, season_year, current_matchday,
                json_text(record, '$.type'), json_text(record, '$.stage'), json_text(record, '$.group'))
            ELSE json_array(id) END AS load_key
    FROM landed_records LEFT JOIN planned_ids USING (competition_code)
    WHERE resource <> 'competition_detail'
), screened AS (
    SELECT *, CASE WHEN is_wanted IS NOT TRUE THEN 'out_of_scope'
        WHEN resource = 'top_scorers' AND place > 50 THEN 'over_limit'
        WHEN resource <> 'standings' AND record_id IS NULL THEN 'no_id' END AS refusal
    FROM scoped
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY resource, refusal, load_key) AS rivals, row_number() OVER (
        PARTITION BY resource, refusal, load_key
        ORDER BY fetched_at, if(resource = 'teams', (competition_code, season_year), NULL), response_id, place) AS turn
    FROM screened
), appended AS (
    SELECT 'areas' AS resource, json_array(id) AS load_key FROM ingest_areas
    UNION ALL SELECT 'competitions', json_array(id) FROM ingest_competitions
    UNION ALL SELECT 'matches', json_array(id) FROM ingest_matches
    UNION ALL SELECT 'teams', json_array(id) FROM ingest_teams
    UNION ALL SELECT 'persons', json_array(id) FROM ingest_persons
    UNION ALL SELECT 'top_scorers', json_array(competition_id, season_year, player_id) FROM ingest_top_scorers
    UNION ALL
    SELECT 'standings', json_array(competition_id, season_year, matchday, type, stage, group_name) FROM ingest_standings
), judged AS (
    SELECT response_id, place AS record_no, resource, competition_code, season_year, record_id, coalesce(refusal, CASE
        WHEN turn <> if(resource IN ('standings', 'top_scorers'), rivals, 1) THEN 'duplicate'
        WHEN appended.load_key IS NULL THEN 'already_exists' END) AS reason
    FROM ranked LEFT JOIN appended USING (resource, load_key)
    UNION ALL
    SELECT response_id, 0, resource, competition_code, season_year, NULL, status FROM scan_responses
    WHERE status IN ('invalid_body', 'no_records') AND resource <> 'competition_detail'
)
SELECT * EXCLUDE (reason), if(reason IS NULL, 'appended', 'skipped') AS action, reason FROM judged

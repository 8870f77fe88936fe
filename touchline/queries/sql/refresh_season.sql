WITH replaced AS (
    SELECT competition_id, season_year FROM judged_responses JOIN planned_ids USING (competition_code)
    WHERE resource = 'matches' AND status = 'readable' AND competition_code = 'PL' AND season_year = 2023
), surviving AS (
    SELECT * FROM stg_matches ANTI JOIN replaced USING (competition_id, season_year)
), refreshed AS (
    SELECT * FROM surviving
    UNION ALL BY NAME
    SELECT * FROM landed_match_facts ANTI JOIN surviving USING (match_id)
    WHERE request_code = 'PL' AND request_season IN (SELECT season_year FROM replaced)
)
SELECT match_id, competition_id, season_year, matchday, stage, status, utc_date, home_team_id, away_team_id,
    home_score_full, away_score_full, home_score_half, away_score_half, winner
FROM refreshed
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY _ingested_at DESC, from_last) = 1

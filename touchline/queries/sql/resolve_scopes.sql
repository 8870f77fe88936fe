SELECT code AS competition_code, season_year, competition_id,
    CASE WHEN competition_id IS NULL THEN 'unknown_code' WHEN season_year IS NULL THEN 'no_seasons'
        ELSE 'ready' END AS status,
    row_number() OVER (ORDER BY code, season_year) AS load_order
FROM plan_codes
LEFT JOIN (SELECT * FROM planned_ids LEFT JOIN discover_seasons USING (competition_code)) known
    ON known.competition_code = code

SELECT competition_id, name AS competition_name, code AS competition_code, season_year,
    current_season_start_date AS season_start_date, current_season_end_date AS season_end_date,
    count(*) AS match_count, area_id
FROM fct_matches LEFT JOIN newest_competitions USING (competition_id)
GROUP BY ALL

SELECT table_name, competition_id, season_year, count(*) AS rows_left
FROM scoped_raw_rows LEFT JOIN dim_competitions USING (competition_id)
WHERE (code = 'CL' OR (code = 'PL' AND season_year = 2024)) IS NOT TRUE
GROUP BY ALL

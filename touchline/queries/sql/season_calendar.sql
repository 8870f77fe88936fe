SELECT json_integer(competition, '$.id') AS competition_id, json_year(season, '$.startDate') AS season_year,
    min(json_date(season, '$.startDate')) AS start_date, max(json_date(season, '$.endDate')) AS end_date,
    min(utc_date) AS first_kickoff, max(utc_date) AS last_kickoff, count(*) AS matches
FROM newest_matches
GROUP BY ALL

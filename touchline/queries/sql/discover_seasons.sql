WITH latest AS (
    SELECT competition_code, records FROM judged_responses
    WHERE resource = 'competition_detail' AND status = 'readable' AND competition_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY competition_code ORDER BY fetched_at DESC, response_id DESC) = 1
), years AS (
    SELECT DISTINCT competition_code, json_year(season, '$.startDate') AS season_year
    FROM (SELECT competition_code, unnest(records) AS season FROM latest)
)
SELECT *, row_number() OVER (PARTITION BY competition_code ORDER BY season_year) AS season_no
FROM years WHERE season_year >= 2022

-- One row per record of a readable response.
SELECT *, json_integer(record, '$.id') AS id,
    competition_code IN (SELECT code FROM plan_codes) AND season_year >= 2022 AS is_planned
FROM (
    SELECT * EXCLUDE (records, status), unnest(records) AS record, generate_subscripts(records, 1) AS place
    FROM judged_responses
)

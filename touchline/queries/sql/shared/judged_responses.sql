-- One row per response, with its status and, if it is readable, the list of its records.
WITH counted AS (
    SELECT *, count(*) AS copies FROM api_responses GROUP BY ALL
), opened AS (
    SELECT *, json_at(body, '$') AS document,
        '$.' || CASE resource WHEN 'competition_detail' THEN 'seasons'
            WHEN 'top_scorers' THEN 'scorers' ELSE resource END AS list_path
    FROM counted
), judged AS (
    SELECT *, CASE
        WHEN resource NOT IN ('areas', 'competitions', 'competition_detail', 'matches', 'teams',
            'persons', 'standings', 'top_scorers') THEN 'unknown_resource'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'invalid_body'
        WHEN resource = 'persons' THEN if(json_integer(document, '$.id') IS NULL, 'no_records', 'readable')
        WHEN json_type(document, list_path) = 'ARRAY' THEN 'readable'
        ELSE 'no_records' END AS status
    FROM opened
)
SELECT response_id, resource, competition_code, season_year, fetched_at, copies, status,
    json_integer(document, '$.season.currentMatchday') AS current_matchday,
    CASE WHEN status <> 'readable' THEN NULL WHEN resource = 'persons' THEN [document]
        ELSE json_extract(json_extract(document, list_path), '$[*]') END AS records
FROM judged

WITH fetched AS (
    SELECT DISTINCT fetched_at, response_id FROM api_responses
), crowded AS (
    SELECT r.*, count(*) AS in_window
    FROM fetched r JOIN fetched e
        ON e.fetched_at > r.fetched_at - INTERVAL 60 SECOND AND e.fetched_at <= r.fetched_at
    WHERE e.fetched_at < r.fetched_at OR e.response_id <= r.response_id
    GROUP BY ALL
)
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS responses,
    count(*) FILTER (in_window > 10) AS over_limit
FROM crowded
GROUP BY ALL

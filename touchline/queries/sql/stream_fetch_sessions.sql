WITH gaps AS (
    SELECT *,
        fetched_at >= lag(fetched_at) OVER (PARTITION BY resource ORDER BY fetched_at) + INTERVAL 30 MINUTE AS is_new
    FROM (SELECT DISTINCT response_id, resource, fetched_at FROM api_responses)
)
SELECT resource, min(fetched_at) AS session_start, max(fetched_at) AS session_end, count(*) AS responses,
    max(fetched_at) > min(fetched_at) + INTERVAL 2 HOUR AS over_target
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY resource ORDER BY fetched_at) AS session_no FROM gaps)
GROUP BY resource, session_no

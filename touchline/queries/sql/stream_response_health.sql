SELECT date_trunc('hour', fetched_at) AS window_start, resource, count(*) AS responses,
    count(*) FILTER (status <> 'readable') AS rejected, coalesce(sum(record_count), 0)::BIGINT AS records
FROM scan_responses
GROUP BY ALL

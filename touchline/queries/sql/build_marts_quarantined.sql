SELECT model, count(content) AS candidate_rows, count(*) FILTER (NOT quarantined) AS published_rows,
    count(*) FILTER (quarantined) AS quarantined_rows
FROM mart_candidates
GROUP BY ALL

SELECT competition_id, season_year, count(*) AS matches,
    min(utc_date) AS oldest_kickoff, max(utc_date) AS newest_kickoff
FROM fct_matches
WHERE status IN ('SCHEDULED', 'TIMED', 'LIVE', 'IN_PLAY', 'PAUSED')
    AND utc_date < (SELECT max(_ingested_at) - INTERVAL 2 DAY FROM raw_matches)
GROUP BY ALL

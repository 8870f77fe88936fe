WITH loads AS (
    SELECT DISTINCT match_id, _ingested_at, status, utc_date, home_score_full, away_score_full,
        (status, utc_date, home_score_full, away_score_full) AS state
    FROM stg_matches
), starts AS (
    SELECT *, count(*) OVER (in_order ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS loads_left
    FROM loads WINDOW in_order AS (PARTITION BY match_id ORDER BY _ingested_at)
    QUALIFY lag(state) OVER in_order IS DISTINCT FROM state
)
SELECT match_id, row_number() OVER in_order AS version_no, status, utc_date, home_score_full, away_score_full,
    _ingested_at AS valid_from, lead(_ingested_at) OVER in_order AS valid_to,
    loads_left - lead(loads_left, 1, 0) OVER in_order AS load_count
FROM starts WINDOW in_order AS (PARTITION BY match_id ORDER BY _ingested_at)

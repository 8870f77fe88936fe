SELECT table_name, competition_id, count(*) AS row_count, count(DISTINCT load_key) AS key_count,
    max(season_year) AS max_season, max(_ingested_at) AS last_ingested_at,
    max(max(_ingested_at)) OVER (PARTITION BY table_name) AS table_watermark
FROM scoped_raw_rows
GROUP BY table_name, competition_id

WITH located (area_id, kind) AS (
    SELECT DISTINCT id, 'area' FROM raw_areas
    UNION ALL SELECT area_id, 'competition' FROM dim_competitions
    UNION ALL SELECT area_id, 'team' FROM dim_teams
    UNION ALL SELECT area_id, 'match' FROM fct_matches JOIN dim_competitions USING (competition_id)
)
SELECT ancestor_id AS area_id, ancestor_name AS name, count(*) FILTER (kind = 'area') AS areas,
    count(*) FILTER (kind = 'competition') AS competitions, count(*) FILTER (kind = 'team') AS teams,
    count(*) FILTER (kind = 'match') AS matches
FROM area_hierarchy JOIN located USING (area_id)
GROUP BY ALL

WITH joined AS (
    SELECT competition_id, season_year, coalesce(is_ready, false) AS offered, coalesce(matches, 0) AS match_rows,
        coalesce(standings, 0) AS standing_rows, coalesce(scorers, 0) AS scorer_rows
    FROM (SELECT DISTINCT competition_id, season_year, true AS is_ready FROM resolve_scopes WHERE status = 'ready')
    NATURAL FULL JOIN (SELECT competition_id, season_year, count(*) AS matches FROM fct_matches GROUP BY ALL)
    NATURAL FULL JOIN (SELECT competition_id, season_year, count(*) AS standings FROM fct_standings GROUP BY ALL)
    NATURAL FULL JOIN (SELECT competition_id, season_year, count(*) AS scorers FROM fct_top_scorers GROUP BY ALL)
)
SELECT *, CASE sign(match_rows) + sign(standing_rows) + sign(scorer_rows)
    WHEN 3 THEN 'complete' WHEN 0 THEN 'missing' ELSE 'partial' END AS coverage
FROM joined WHERE competition_id IS NOT NULL AND season_year IS NOT NULL

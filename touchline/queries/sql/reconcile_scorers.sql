WITH counted AS (
    SELECT competition_id, season_year, person_id, count(*) AS found
    FROM finished_events
    WHERE event_type = 'GOAL' AND detail IS DISTINCT FROM 'OWN'
        AND person_id IS NOT NULL AND competition_id IS NOT NULL AND season_year IS NOT NULL
    GROUP BY ALL
)
SELECT competition_id, season_year, person_id, goals AS reported_goals, coalesce(found, 0) AS event_goals,
    CASE WHEN scorer_id IS NULL THEN 'unlisted' WHEN goals = event_goals THEN 'agrees' ELSE 'differs' END AS verdict
FROM fct_top_scorers FULL JOIN counted USING (competition_id, season_year, person_id)

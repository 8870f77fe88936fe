WITH entered AS (
    SELECT competition_id, season_year, match_id, team_id, person_id, min(minute) AS entry_minute
    FROM finished_events
    WHERE event_type = 'SUBSTITUTION' AND minute IS NOT NULL AND team_id IS NOT NULL AND person_id IS NOT NULL
    GROUP BY ALL
), credited AS (
    SELECT s.*, count(*) FILTER (g.person_id = s.person_id) AS scored,
        count(*) FILTER (g.additional_person_id = s.person_id) AS assisted
    FROM entered s LEFT JOIN finished_events g ON g.match_id = s.match_id AND g.team_id = s.team_id
        AND g.event_type = 'GOAL' AND g.minute >= entry_minute AND g.detail IS DISTINCT FROM 'OWN'
    GROUP BY ALL
)
SELECT competition_id, season_year, team_id, count(*) AS entries, avg(entry_minute) AS mean_entry_minute,
    sum(scored)::BIGINT AS goals, sum(assisted)::BIGINT AS assists
FROM credited
GROUP BY ALL

WITH roles AS (
    SELECT competition_id, season_year, match_id, person_id, event_type AS role, detail FROM finished_events
    UNION ALL
    SELECT competition_id, season_year, match_id, additional_person_id, if(event_type = 'GOAL', 'ASSIST', 'OFF'), detail
    FROM finished_events
)
SELECT competition_id, season_year, person_id, name AS person_name, count(DISTINCT match_id) AS matches_with_events,
    count(*) FILTER (role = 'GOAL' AND detail IS DISTINCT FROM 'OWN') AS goals,
    count(*) FILTER (role = 'GOAL' AND detail = 'PENALTY') AS penalty_goals,
    count(*) FILTER (role = 'GOAL' AND detail = 'OWN') AS own_goals,
    count(*) FILTER (role = 'ASSIST') AS assists,
    count(*) FILTER (role = 'BOOKING' AND detail = 'YELLOW') AS yellow_cards,
    count(*) FILTER (role = 'BOOKING' AND detail IN ('RED', 'YELLOW_RED')) AS red_cards,
    count(*) FILTER (role = 'SUBSTITUTION') AS subbed_in, count(*) FILTER (role = 'OFF') AS subbed_out
FROM roles LEFT JOIN dim_persons USING (person_id)
WHERE person_id IS NOT NULL
GROUP BY ALL

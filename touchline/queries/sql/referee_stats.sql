WITH listed AS (
    SELECT id AS match_id, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM (SELECT id, json_items(referees, '$') AS items FROM newest_matches WHERE status = 'FINISHED')
), officiated AS (
    SELECT match_id, json_integer(item, '$.id') AS referee_id, json_text(item, '$.name') AS name
    FROM listed WHERE json_text(item, '$.type') = 'REFEREE' AND referee_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY place) = 1
), totals AS (
    SELECT referee_id, season_year, max(name) AS referee_name, count(DISTINCT match_id) AS matches,
        count(*) FILTER (event_type = 'BOOKING' AND detail = 'YELLOW') AS yellow_cards,
        count(*) FILTER (event_type = 'BOOKING' AND detail IN ('RED', 'YELLOW_RED')) AS red_cards,
        count(*) FILTER (event_type = 'GOAL' AND detail = 'PENALTY') AS penalty_goals
    FROM officiated JOIN fct_matches USING (match_id) LEFT JOIN int_match_events USING (match_id)
    GROUP BY ALL
)
SELECT *, (yellow_cards + red_cards) / matches AS cards_per_match FROM totals

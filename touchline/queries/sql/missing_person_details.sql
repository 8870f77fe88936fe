SELECT person_id, count(DISTINCT team_id) AS team_count, min(first_seen) AS first_seen
FROM squad_members
WHERE person_id NOT IN (SELECT id FROM raw_persons UNION SELECT id FROM landed_records WHERE resource = 'persons')
GROUP BY ALL

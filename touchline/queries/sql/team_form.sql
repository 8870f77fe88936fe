SELECT team_id, match_id, utc_date, coalesce(string_agg(result, '') OVER last_five, '') AS form,
    coalesce(sum(points) OVER last_five, 0)::BIGINT AS form_points,
    coalesce(sum(scored) OVER last_five, 0)::BIGINT AS form_goals_for,
    coalesce(sum(conceded) OVER last_five, 0)::BIGINT AS form_goals_against,
    (utc_date::DATE - (max(utc_date) OVER last_five)::DATE)::BIGINT AS rest_days
FROM match_sides WHERE utc_date IS NOT NULL
WINDOW last_five AS (PARTITION BY team_id ORDER BY utc_date, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)

SELECT competition_code || '-' || season_year AS season_key, competition_id, season_year,
    season_start_date AS start_date, season_end_date AS end_date
FROM int_competition_seasons

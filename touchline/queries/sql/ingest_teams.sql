SELECT * EXCLUDE (competition_code, season_year) FROM landed_teams ANTI JOIN raw_teams USING (id)

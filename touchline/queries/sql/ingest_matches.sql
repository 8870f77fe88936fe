SELECT * EXCLUDE (competition_code, season_year, from_first, from_last)
FROM landed_match_versions ANTI JOIN raw_matches USING (id)
WHERE from_first = 1

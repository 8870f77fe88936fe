SELECT * FROM landed_competitions ANTI JOIN raw_competitions USING (id)

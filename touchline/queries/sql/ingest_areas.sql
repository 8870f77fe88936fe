SELECT * FROM landed_areas ANTI JOIN raw_areas USING (id)

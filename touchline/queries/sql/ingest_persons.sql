SELECT * FROM landed_persons ANTI JOIN raw_persons USING (id)

SELECT competition_id, name, code, type, area_id, area_name FROM newest_competitions

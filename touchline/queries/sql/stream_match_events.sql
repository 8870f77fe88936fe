SELECT * FROM fct_match_events

"""Team ratings, playing styles and forecasts derived from match results."""

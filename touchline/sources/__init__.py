"""Source readers for Parquet datasets and response files in the landing zone."""

"""Batch jobs that write to the warehouse: load, refresh, build and the daily run."""

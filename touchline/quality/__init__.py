"""Data quality checks, reconciliation and profiling."""

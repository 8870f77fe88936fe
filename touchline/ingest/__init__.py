"""Transform landed API responses into raw table rows. This package does not write to tables."""

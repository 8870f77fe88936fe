"""Generic DataFrame transforms with no soccer-specific logic."""

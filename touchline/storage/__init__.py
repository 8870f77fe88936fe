"""Warehouse storage: catalog tables, their physical layout, write locking and crash recovery."""

"""Analyst and dashboard queries, implemented as functions over the data models."""

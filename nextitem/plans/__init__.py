"""Whole jobs over the tables, pipeline stages and day-by-day runs."""

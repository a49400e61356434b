"""Readers for the landed tables: readings, logger CSV files and the monthly archive."""

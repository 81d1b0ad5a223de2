"""Readers and writers for input tables, CSV files, JSON reports, models and intermediate tables."""

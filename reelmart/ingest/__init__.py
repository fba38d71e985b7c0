"""Parsing and loading of delivered CSV files, with a quarantine for bad records."""

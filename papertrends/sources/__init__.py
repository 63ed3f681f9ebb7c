"""Readers and writers for input tables, raw API pages, JSON/CSV files, databases and the store."""

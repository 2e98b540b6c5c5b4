"""Readers and writers for input tables, stored results, CSV exports and the catalog."""

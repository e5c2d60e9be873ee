"""Readers and writers for incident tables, CSV exports and the warehouse."""

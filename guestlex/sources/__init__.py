"""Readers and writers for stored tables, word lists, CSV exports and updatable tables."""

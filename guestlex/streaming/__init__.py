"""Structured Streaming jobs over the change feed and over folders of CSV exports."""

"""Lexicons, scales and models learned from review data."""

"""Structured Streaming jobs that keep tables up to date, even with arbitrarily late data."""

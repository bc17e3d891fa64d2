"""Structured Streaming jobs that keep current tables and the monthly ratio
up to date as export records arrive."""

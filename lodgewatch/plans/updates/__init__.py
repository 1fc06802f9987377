"""Incremental table updates from corrections and new scrapes."""

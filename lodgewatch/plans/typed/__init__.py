"""Typed, deduplicated listings, crime reports and comments for downstream analysis."""

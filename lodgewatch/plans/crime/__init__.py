"""Temporal, spatial and frequency analysis of crime reports."""

"""Reverse geocoding to addresses and zip codes using the street register and the paid address service."""

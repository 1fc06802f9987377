"""Analysis of guest reviews and comments."""

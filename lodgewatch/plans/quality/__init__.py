"""Data quality checks for rejected, duplicate, late and inconsistent feed records."""

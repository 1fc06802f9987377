"""The rental market and how it relates to crime nearby."""

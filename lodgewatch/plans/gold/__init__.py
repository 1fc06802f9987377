"""Gold layer tables for dashboards."""

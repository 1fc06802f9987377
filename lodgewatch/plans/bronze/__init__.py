"""Bronze layer: ingestion of downloaded files into CSV directories, and CSV exports."""

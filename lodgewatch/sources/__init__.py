"""Sources and sinks: feed files, CSV directories, stored tables and the address service."""

"""Column expressions for parsing, timestamps, text and geospatial data. All of them run in the JVM."""

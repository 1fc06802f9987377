"""Jobs and reports, organized by subject area.

Each has a DataFrame transformation that contains the logic, and an entry point taking (spark, data_dir) that applies
it to the tables in a data directory. Entry points that write output also accept an `output_dir`; if it is omitted,
they write to scratch space that lasts for the lifetime of the application.

The .sql file next to a job is a simple DuckDB reference implementation. The tests compare the two results.
"""

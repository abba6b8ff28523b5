"""Batch jobs that read input tables, apply operators and write any outputs.

A job takes a session and `data_dir`, the directory containing the `<table>.parquet` inputs, and
returns a DataFrame. Jobs that write output also take `out_dir`; if it is omitted, they use scratch
storage that lasts for the lifetime of the application.

A `.sql` file next to a job contains the equivalent DuckDB query, and the tests compare the results.
"""

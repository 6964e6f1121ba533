"""Jobs and reports: each reads tables from ``data_dir``, applies operators and returns rows.

Jobs that write tables also take an output ``root``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory contains the equivalent DuckDB queries.
"""

"""Job entry points. Each reads input tables from ``data_dir`` and returns its result as a DataFrame.

Jobs that write output take an ``output_dir``. Rerunning with the same directory overwrites, appends to
or resumes the existing output. Without one, jobs write to scratch space that is removed when Spark stops.
Each module has a companion ``_sql`` module with equivalent DuckDB reference queries for the tests.
"""

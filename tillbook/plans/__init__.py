"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. A query that modifies tables works on a
copy in its own warehouse, never on ``data_dir``. That warehouse is created in new scratch space
unless a location is given; rerunning with the same location resumes where the query stopped.

Each module has a companion ``<module>_sql`` with equivalent queries in plain DuckDB SQL. The tests
compare their results.
"""

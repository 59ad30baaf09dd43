"""Predefined queries over a data directory containing the input tables as `<name>.parquet`.

Each function takes `(spark, data_dir)`, runs operators or a job on those tables with the
default settings, and returns a DataFrame. Jobs write to a temporary directory scoped to the
application; to persist their output, call them from `curbcast.plans` with your own paths.

Each module's `_sql` counterpart provides independent reference implementations in DuckDB SQL.
"""

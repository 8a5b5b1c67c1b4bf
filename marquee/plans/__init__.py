"""Named queries over a directory of tables.

Each query takes ``(spark, data_dir)``, passes the input tables to a report or job and returns its result.
Jobs write to the session's workspace. Queries that can be expressed in plain SQL have a DuckDB
reference query, ``<NAME>_SQL``, which the tests compare their output against.
"""

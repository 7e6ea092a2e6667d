"""Predefined queries over a directory of raw tables.

Each is a function ``(spark, data_dir) -> DataFrame``. Those that write tables or files also take
a ``work_dir``, which defaults to a new scratch directory. Where a query can be expressed in SQL,
an adjacent ``<NAME>_SQL`` constant holds the DuckDB equivalent, and the tests compare the two.
"""

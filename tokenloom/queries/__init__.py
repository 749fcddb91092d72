"""Built-in queries over a directory of the standard tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write files use a new directory under
``spark.checkpoint.dir``. A query that can be expressed in SQL is followed by a ``*_SQL`` constant: a naive
DuckDB reference implementation that the tests compare it against.
"""

"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Each query applies operators and jobs to the tables with fixed parameters. Queries that write use a
new directory under ``spark.checkpoint.dir``. Each module has a matching ``*_sql.py`` with the
equivalent DuckDB SQL, which the tests use as a reference implementation.
"""

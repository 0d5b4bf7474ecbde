"""Predefined queries over a folder of Parquet tables, each with the signature (spark, folder).

Queries that write output use a new directory under ``spark.checkpoint.dir`` and return the data read back from it.
Each module has a ``*_sql.py`` counterpart with equivalent DuckDB SQL, which the tests use as a reference.
"""

"""Predefined queries. Each takes ``(spark, data_dir)``, where ``data_dir`` is a ``Dataset`` folder.

Queries that write data also take ``output``, which defaults to a new folder under ``spark.checkpoint.dir``. Unless a
docstring says otherwise, queries use only valid ratings and do not deduplicate rows.

Where a query can be expressed in SQL, an accompanying ``<NAME>_SQL`` constant holds a DuckDB reference implementation.
It is written for readability rather than scale, and the tests compare the query's output against it.
"""

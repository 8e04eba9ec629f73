"""Named jobs that run against a data directory.

Each job is a function of ``(spark, data_dir)`` that reads its inputs, composes the library's
transformations and returns the result. Jobs that write tables use a new directory under
``spark.checkpoint.dir`` and read their result back from it. The ``sql`` directory holds a DuckDB
reference query for each exact result, which the tests compare against.
"""

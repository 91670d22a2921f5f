"""Example queries that run each job against a folder of Parquet source tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Output is written to a new folder
under ``spark.checkpoint.dir``, which isolates runs from each other and from any real warehouse. The queries
serve as usage examples and as smoke tests for a new dataset or cluster. Each module has a ``<module>_sql``
counterpart with equivalent DuckDB SQL, which the tests use to compute expected results.
"""

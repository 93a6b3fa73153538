"""Built-in queries over a directory of Parquet tables; see ``reelmine.sources.tables``.

Each query is a function of ``(spark, sf_dir)`` that returns a DataFrame; any other arguments have
defaults. Queries that write files or tables take an ``output`` path, which defaults to scratch
space. Where a query can be expressed in DuckDB, its reference SQL is defined next to it as
``<NAME>_SQL``, and the tests compare the two results.
"""

"""Named queries over a folder of Parquet tables, each a function of ``(spark, data_dir)``.

Queries that write files take an ``output`` folder, which defaults to a new subfolder of the shared
checkpoint folder. Each ``*_sql`` module holds the DuckDB reference SQL used to test the corresponding query module.
"""

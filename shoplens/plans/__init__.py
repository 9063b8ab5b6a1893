"""Whole queries over the input tables: ``f(spark, data_dir, **params) -> DataFrame``.

Each module groups the queries of one area. Where a query's result can be
stated in SQL, the module carries that SQL (DuckDB dialect, over views named
after the input tables) as a constant beside the query; the tests run both
and compare.
"""

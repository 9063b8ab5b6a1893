"""shoplens: a Spark-native real-time shop analytics warehouse.

App logs and database change logs come in as topics of JSON text; the jobs in
this package parse them, stamp and route collector logs, relay inserted orders,
keep day-partitioned fact tables and daily active-user sets, and answer the
dashboard questions (launches, active users, orders and revenue per day and
hour) plus a BM25 search over film documents.

Layout:

* ``functions``  column expressions (JSON checks, time parts, names, tokens)
* ``sources``    readers for the input tables, topic folders and fact tables
* ``sinks``      idempotent writers for topics, fact tables and archives
* ``operators``  DataFrame -> DataFrame transforms shared by batch and streaming
* ``plans``      whole queries: (spark, data_dir, **params) -> DataFrame
* ``streaming``  Structured Streaming jobs built from the same operators
"""

__version__ = "0.1.0"

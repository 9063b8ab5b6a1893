"""Idempotent writers: topic folders, day-partitioned fact tables, archives, user sets.

Every writer takes a batch key and writes with dynamic partition overwrite
into partitions that include that key, so writing the same batch again
replaces its own rows and nothing else. That makes ``foreachBatch`` sinks,
which are at-least-once, exactly-once in effect.
"""

"""Structured Streaming queries that maintain the tables of the `live` layer.

Duplicates must be detected and late sales counted no matter how late they arrive, so no stream uses
a watermark. State therefore grows with the number of distinct keys and is kept off-heap in RocksDB.
Results don't depend on arrival order, batch sizes or restarts.
"""

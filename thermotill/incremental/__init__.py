"""Incremental updates to stored tables, without a full rebuild.

Every update is idempotent and can be safely retried after an interruption at any point.
"""

"""Structured Streaming versions of the jobs.

The feeds revise records that are years old and redeliver them weeks later, so no job here sets a watermark:
late data is never dropped. Use the RocksDB state store for the jobs that keep update IDs in state.
"""

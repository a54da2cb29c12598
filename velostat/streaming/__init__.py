"""Structured Streaming versions of the daily jobs (file streams, foreachBatch)."""

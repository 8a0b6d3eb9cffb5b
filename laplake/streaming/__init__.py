"""Structured Streaming jobs for the live feeds.

The source delivers duplicates, some rows arrive days late, and none may be dropped, so no watermark
could safely evict state from Spark's state store. Instead, each job keeps its state in tables in
its own folder, and a micro-batch reads only the sessions it affects. Writes are idempotent and
keyed by batch ID, so a job can restart after stopping at any point without data loss or duplicates.

A job's folder also holds its checkpoint; keep or delete the folder as a whole.
"""

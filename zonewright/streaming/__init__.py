"""Streaming versions of the batch loads, reading from file sources with exactly-once semantics across restarts.

Data can arrive months late, so this package uses no watermarks and never drops late rows.
"""

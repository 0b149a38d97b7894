"""Streaming versions of the batch loads.

Each job streams unprocessed files from the raw tables and returns its cumulative output.
Progress is checkpointed in the environment's warehouse, so a rerun in the same environment resumes from the
checkpoint. If an ``interval`` is given, the job runs continuously instead.
"""

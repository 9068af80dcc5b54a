"""Structured Streaming versions of the batch loads.

Each job takes streams of landed rows and returns a `DataStreamWriter`, so the caller chooses the
checkpoint location and the trigger. Spark may reprocess a micro-batch after a failure, so every
job is idempotent.
"""

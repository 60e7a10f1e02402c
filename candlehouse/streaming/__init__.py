"""Structured Streaming jobs over inbox folders.

Each job processes the data that has arrived since its last run and then stops. Spark checkpoints its progress.
Writes are idempotent because they are keyed by row content, so replaying a batch after a failure has no effect.
"""

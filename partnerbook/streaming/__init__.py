"""Structured Streaming jobs over landing deliveries.

Each job reads landing rows as a stream, applies each micro-batch with
``foreachBatch`` in an idempotent way (a replayed batch changes nothing), and keeps
its progress in a checkpoint folder on shared storage, so a restart after a stop
resumes without losing or repeating rows.
"""

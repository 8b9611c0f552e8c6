"""Structured Streaming versions of the capture metrics.

Captures arrive as files; each query types and de-duplicates them, keeps its
state in Spark's state store (checkpointed), and writes through
``foreachBatch`` into insert-if-absent tables, so a replayed micro-batch after a
restart adds nothing.

Event time is nanoseconds read as microseconds (time scaled by 1000), so
Spark's microsecond timestamps keep nanosecond precision in windows, session
gaps and watermarks. ``scaled_interval`` converts a nanosecond span to the
matching interval text.
"""

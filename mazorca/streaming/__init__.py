"""Structured Streaming jobs that update tables as deliveries land in an inbox folder.

Each ``*_job`` function takes a stream and returns a ``StreamJob``; the caller chooses the trigger
and starts it. Checkpoints are stored next to the tables for exactly-once results across restarts.
No job uses a watermark, because records can arrive months late and must still be counted.
"""

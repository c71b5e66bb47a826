"""Structured Streaming jobs that update tables incrementally as rows arrive.

A ledger must process late data however late it arrives, so no watermark could ever evict streaming
state. These jobs store their state in tables instead, and every batch handler is idempotent.
Combined with the stream's checkpoint, this gives exactly-once semantics.

Each job is returned as a `DataStreamWriter`: start it with a trigger, or pass it to `run_available_now`.
"""

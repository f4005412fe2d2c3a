"""Structured Streaming jobs over landed tables (feed messages, trades,
export lines, backfill responses).

Sources are Parquet folders read with the file source, so new files are
picked up as they land.  Every query has a checkpoint; sinks are either the
exactly-once file sink or a ``foreachBatch`` writer whose writes are keyed by
batch id or merged by key, so a replayed batch changes nothing.
"""

"""Structured Streaming versions of the landing and merge jobs.

Landed tables are read as append-only file streams. Stateless jobs write with the
exactly-once file sink; stateful merges keep their per-key aggregate in Spark's state
store (no watermark: late bars and old links must never be dropped) and publish each
micro-batch's changed keys to a change log partitioned by ``batch_id``. A replayed
batch overwrites its own partition, so a restart from the checkpoint resumes exactly
once; the current table is the latest logged row of every key.
"""

"""Structured Streaming jobs that keep reports current as rows arrive.

The plant tables are mutable, so most jobs use ``foreachBatch``: each
micro-batch is stored under its batch id (a retried batch overwrites its own
partition, so retries are idempotent), and the affected slice of the result
table is recomputed from everything stored so far and overwritten partition
by partition.  Restarting from the checkpoint location replays exactly the
batches that were not committed.
"""

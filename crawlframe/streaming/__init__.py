"""Structured Streaming jobs over captured requests.

Requests are read as a file stream. Each micro-batch is handled by
``foreachBatch`` with explicit state tables, one snapshot per batch id, so
a replayed batch rewrites exactly what it wrote before (idempotent sinks)
and a restart from the checkpoint continues where the last committed
batch ended.
"""

"""Streaming jobs that incrementally update stored tables.

Events can arrive days late and must still be processed, so no watermark could safely evict operator
state. Instead, each stream is a micro-batch handler that keeps its state in tables, reading and
writing only the rows the batch affects. Each write is tagged with the batch ID, so replaying a
batch after a failure is idempotent.
"""

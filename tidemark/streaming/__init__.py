"""Structured Streaming versions of the incremental jobs.

Each job reads a landing folder as a file stream, keeps its progress in a
checkpoint folder and writes through ``foreachBatch`` into stored tables with
key-based upserts.  Re-running a micro-batch after a failure rewrites the same
content, so a restart from the checkpoint neither loses nor doubles rows.
"""

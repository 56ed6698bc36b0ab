"""Structured Streaming: the sales fact read as an append-only stream.

Every streaming job records its progress in a checkpoint location under the
session's shared checkpoint folder, so a stopped job resumes where it left
off, and writes its sink idempotently from ``foreachBatch``: replaying a
micro-batch after a failure rewrites the same rows instead of adding them
again.
"""

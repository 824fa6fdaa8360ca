"""Structured Streaming jobs that keep stored tables current as export files arrive.

Each job reads files with a fixed schema (no inference), processes every
micro-batch with ``foreachBatch`` into idempotent writes, and records progress in
a checkpoint location, so a restart or a replayed batch neither loses nor
doubles rows.
"""

"""Structured Streaming jobs over reading files as they land.

Every runner reads a landing folder of Parquet files with the fixed readings
schema, keeps its progress in a checkpoint folder (so a restart resumes
without losing or repeating a file), and writes through an exactly-once
sink: the file sink, or ``foreachBatch`` with idempotent per-batch writes.
"""

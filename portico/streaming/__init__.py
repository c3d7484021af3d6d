"""Structured Streaming jobs over the operation logs and incidents.

Each job reads the raw tables as streams of arriving Parquet files with their declared
schemas, keeps its progress and state in a checkpoint folder beside its result table
(so a stopped job resumes without loss or double counting), and writes results with
an idempotent keyed upsert or Spark's exactly-once file sink.
"""

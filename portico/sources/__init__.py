"""Readers and writers: raw Parquet tables, CSV, and the result-table sinks."""

from portico.sources.tables import read_raw, read_logs, stack_logs
from portico.sources.warehouse import Warehouse

__all__ = ["read_raw", "read_logs", "stack_logs", "Warehouse"]

"""Fragments for the DuckDB reference SQL kept beside the queries.

They state, in plain SQL, what a query returns so the tests can compare the Spark
result with an independent engine over the same Parquet tables.
"""

from __future__ import annotations

from portico.functions.text import WHITESPACE

WS_SQL = "(" + " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE) + ")"


def strip(expr: str) -> str:
    """DuckDB expression that strips the same white space as strip_ws."""
    return f"trim({expr}, {WS_SQL})"


def clean(expr: str) -> str:
    """DuckDB form of clean_text."""
    s = strip(expr)
    return f"(CASE WHEN lower({s}) = 'nan' THEN NULL ELSE {s} END)"


def nan_null(expr: str) -> str:
    return f"(CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END)"

"""Comparison helpers for tests."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

from emporium.sources.schemas import SOURCE_TABLES


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _order(row):
    return tuple((v is None, str(v)) for v in row)


def as_bag(rows) -> list[tuple]:
    """Rows as a sorted list of normalised tuples (order-insensitive)."""
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=_order)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each raw table of ``folder`` as a view."""
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duckdb_over_frames(frames: dict) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with pandas frames registered under table names."""
    con = duckdb.connect()
    for name, pdf in frames.items():
        con.register(f"{name}_frame", pdf)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM {name}_frame")
    return con

"""Text clean-up helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other white
    space stay.  Spark's ``trim`` without a trim string does exactly this."""
    return F.trim(col)


def clean_city(col: Column) -> Column:
    """City names: padding removed, Unicode-aware lower case, no normalisation."""
    return F.lower(strip_spaces(col))


def clean_state(col: Column) -> Column:
    """Region codes: padding removed, Unicode-aware upper case."""
    return F.upper(strip_spaces(col))


def exceeds_length(col: Column, limit: int) -> Column:
    """True when the value has more than ``limit`` code points; NULL never does."""
    return F.coalesce(F.char_length(col) > F.lit(limit), F.lit(False))

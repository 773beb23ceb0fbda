"""Column expressions for raw text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def after_last(col: Column | str, marker: str) -> Column:
    """Text after the last occurrence of ``marker``, trimmed (the whole text when absent)."""
    return F.trim(F.substring_index(F.col(col) if isinstance(col, str) else col, marker, -1))


def parse_bracketed_time(col: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse a time written with a stray ``[``; unparsable text gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(F.replace(c, F.lit("["), F.lit("")), F.lit(fmt))

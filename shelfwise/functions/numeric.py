"""Scalar expressions for quantities, identifiers and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate(col: Column) -> Column:
    """Toward zero, as a whole number."""
    return col.cast("long")


def round_half_down(col: Column, places: int = 0) -> Column:
    """Round with exact halves going down: 1.5 -> 1, 2.5 -> 2, -1.5 -> -2, 1.51 -> 2."""
    scale = 10.0 ** places
    return F.ceil(col * scale - F.lit(0.5)) / scale if places else F.ceil(col - F.lit(0.5)).cast("double")


def round_to(col: Column, places: int) -> Column:
    """Round half-to-even to ``places`` decimals."""
    return F.bround(col, places)


def binary_id_to_guid(col: Column) -> Column:
    """16-byte id to a lower-case GUID string.

    The hex text is regrouped from the 1-based positions (25, 8), (21, 4), (17, 4),
    (1, 4) and (5, 12), joined by hyphens.
    """
    h = F.hex(col)
    parts = [F.substring(h, 25, 8), F.substring(h, 21, 4), F.substring(h, 17, 4), F.substring(h, 1, 4),
             F.substring(h, 5, 12)]
    return F.lower(F.concat_ws("-", *parts))


def parse_time(col: Column, fmt: str) -> Column:
    """Parse text with a pattern; text that does not parse gives null."""
    return F.try_to_timestamp(col, F.lit(fmt))


def midnight(col: Column) -> Column:
    return F.date_trunc("day", col)


def in_zone(col: Column, zone: str) -> Column:
    """Wall-clock time in ``zone`` of a UTC timestamp."""
    return F.from_utc_timestamp(col, zone)

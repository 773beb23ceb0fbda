"""Radius join of two point sets without a cross product.

Points are mapped to the unit sphere and bucketed in a 3-D grid whose cell edge is
the chord of the search radius. Two points within the radius lie in the same or an
adjacent cell, so one side is replicated to its 27 neighbour cells and equi-joined
on the cell; the exact distance test runs only on those candidates. Working on the
sphere avoids special cases at the poles and the date line.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.geo import EARTH_RADIUS_KM, unit_vector

OFFSETS = [-1, 0, 1]


def _cells(df: DataFrame, lat: str, lon: str, edge: float) -> DataFrame:
    x, y, z = unit_vector(F.col(lat), F.col(lon))
    return df.withColumns({
        "_cx": F.floor(x / edge).cast("long"),
        "_cy": F.floor(y / edge).cast("long"),
        "_cz": F.floor(z / edge).cast("long"),
    })


def radius_candidates(left: DataFrame, right: DataFrame, radius_km: float,
                      left_cols=("lat", "lon"), right_cols=("lat", "lon")) -> DataFrame:
    """All (left, right) pairs that may lie within ``radius_km``; a superset of the true pairs.

    Columns of both inputs must be distinct. Rows with null coordinates never match.
    """
    angle = radius_km / EARTH_RADIUS_KM
    edge = 2 * math.sin(min(angle, math.pi) / 2) * (1 + 1e-9) + 1e-12
    lcells = _cells(left.filter(F.col(left_cols[0]).isNotNull() & F.col(left_cols[1]).isNotNull()),
                    *left_cols, edge)
    rcells = _cells(right.filter(F.col(right_cols[0]).isNotNull() & F.col(right_cols[1]).isNotNull()),
                    *right_cols, edge)
    shifts = F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c"))
        for a in OFFSETS for b in OFFSETS for c in OFFSETS
    ])
    spread = lcells.withColumn("_s", F.explode(shifts)).withColumns({
        "_cx": F.col("_cx") + F.col("_s.a"),
        "_cy": F.col("_cy") + F.col("_s.b"),
        "_cz": F.col("_cz") + F.col("_s.c"),
    }).drop("_s")
    return spread.join(rcells, ["_cx", "_cy", "_cz"]).drop("_cx", "_cy", "_cz")

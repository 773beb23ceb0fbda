"""Geographic distance expressions.

Distances follow the spherical law of cosines on degrees: the central angle in
degrees times 60 nautical miles per degree, 1.1515 statute miles per nautical mile
and 1.609344 km per statute mile (about 111.19 km per degree of arc).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MILES_PER_DEGREE = 60 * 1.1515
KM_PER_MILE = 1.609344
KM_PER_DEGREE = MILES_PER_DEGREE * KM_PER_MILE
EARTH_RADIUS_KM = KM_PER_DEGREE * 180 / math.pi


def central_angle_degrees(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    r1, r2 = F.radians(lat1), F.radians(lat2)
    cosine = F.sin(r1) * F.sin(r2) + F.cos(r1) * F.cos(r2) * F.cos(F.radians(lon1 - lon2))
    return F.degrees(F.acos(F.least(F.greatest(cosine, F.lit(-1.0)), F.lit(1.0))))


def distance_miles(lat1, lon1, lat2, lon2) -> Column:
    return central_angle_degrees(lat1, lon1, lat2, lon2) * MILES_PER_DEGREE


def distance_km(lat1, lon1, lat2, lon2) -> Column:
    """Unrounded kilometres."""
    return distance_miles(lat1, lon1, lat2, lon2) * KM_PER_MILE


def rounded_km(lat1, lon1, lat2, lon2) -> Column:
    """Kilometres rounded to two decimals, as radius tests compare them."""
    return F.round(distance_km(lat1, lon1, lat2, lon2), 2)


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Point on the unit sphere; chord length grows monotonically with arc length."""
    la, lo = F.radians(lat), F.radians(lon)
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)

"""Geospatial distance functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemill.functions.columns import ColumnOrName

# Earth's radius in miles, and the conversion factor from miles to each supported unit.
EARTH_RADIUS_MILES = 3961
UNITS_PER_MILE = {"mi": 1.0, "km": 1.60934}


def haversine_distance(
    from_lat: ColumnOrName,
    from_lon: ColumnOrName,
    to_lat: ColumnOrName,
    to_lon: ColumnOrName,
    unit: str = "mi",
) -> Column:
    """Return the great-circle distance between two points in degrees, or null unless all coordinates are finite."""
    if unit not in UNITS_PER_MILE:
        raise ValueError(f"unit must be one of {sorted(UNITS_PER_MILE)}, not {unit!r}")

    def haversine(start: ColumnOrName, end: ColumnOrName) -> Column:
        return F.sin((F.radians(end) - F.radians(start)) / 2) ** 2

    cos_product = F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat))
    hav_angle = F.nanvl(
        haversine(from_lat, to_lat) + cos_product * haversine(from_lon, to_lon),
        F.lit(None),
    )
    # Floating-point error can push the haversine just outside [0, 1], where sqrt or asin is undefined.
    central_angle = 2 * F.asin(F.sqrt(F.least(F.abs(hav_angle), F.lit(1.0))))
    return F.when(
        hav_angle.isNotNull(), central_angle * EARTH_RADIUS_MILES * UNITS_PER_MILE[unit]
    )

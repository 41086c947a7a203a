"""Coordinate validation and great-circle distances."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

from hiremart.functions.columns import ColumnOrName, as_column

# The Earth's radius in miles, and conversion factors from miles to each supported unit.
EARTH_RADIUS_MILES = 3961
UNITS_PER_MILE = {"mi": 1.0, "km": 1.60934}


def is_valid_point(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Return true for valid coordinates, and false or null if either value is null, NaN or out of range."""
    return as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )


def haversine_distance(
    lat1: ColumnOrName,
    lon1: ColumnOrName,
    lat2: ColumnOrName,
    lon2: ColumnOrName,
    unit: str = "mi",
) -> Column:
    """Return the great-circle distance in miles ('mi') or kilometres ('km') between two points given in degrees."""
    if unit not in UNITS_PER_MILE:
        raise ValueError(f"unit must be one of {sorted(UNITS_PER_MILE)}, not {unit!r}")
    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))
    lat_term = sin(radians(lat2 - lat1) / 2) ** 2
    lon_term = sin(radians(lon2 - lon1) / 2) ** 2
    haversine = lat_term + cos(radians(lat1)) * cos(radians(lat2)) * lon_term
    # Clamp to 1: for antipodal points, floating-point error can push the value outside the domain of arcsine.
    half_chord = sqrt(when(haversine > 1, 1.0).otherwise(haversine))
    return 2 * EARTH_RADIUS_MILES * asin(half_chord) * UNITS_PER_MILE[unit]

"""Range validation and distance calculations for coordinates in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, nanvl, pi, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def valid_latitude(col_name: str = "latitude") -> Column:
    return col(col_name).between(-90, 90)


def valid_longitude(col_name: str = "longitude") -> Column:
    return col(col_name).between(-180, 180)


def great_circle_km(start: tuple[str, str], end: tuple[str, str]) -> Column:
    """Return the haversine distance in km between two pairs of (latitude, longitude) columns."""
    lat1, lon1, lat2, lon2 = (radians(col_name) for col_name in (*start, *end))
    sin_half_dlat = sin((lat2 - lat1) / 2)
    sin_half_dlon = sin((lon2 - lon1) / 2)
    half_chord = sqrt(sin_half_dlat**2 + cos(lat1) * cos(lat2) * sin_half_dlon**2)
    # For antipodal points, rounding error can push the half chord above 1, where asin returns NaN.
    return nanvl(asin(half_chord), pi() / 2) * (2 * EARTH_RADIUS_KM)

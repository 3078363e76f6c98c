"""Geospatial column expressions for coordinates and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokewise.functions import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_008.8


def is_valid_coordinate(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Check that latitude and longitude are both in range. NaN is invalid."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def distance_m(
    lat_a: ColumnOrName, lng_a: ColumnOrName, lat_b: ColumnOrName, lng_b: ColumnOrName
) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""

    def haversine(a: ColumnOrName, b: ColumnOrName) -> Column:
        return F.pow(F.sin(F.radians(as_column(b) - as_column(a)) / 2), 2)

    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    half_chord = F.sqrt(
        haversine(lat_a, lat_b) + cos_lat_product * haversine(lng_a, lng_b)
    )
    return (
        2 * EARTH_RADIUS_M * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def to_cartesian(latitude: ColumnOrName, longitude: ColumnOrName) -> list[Column]:
    """Convert to Earth-centred x, y, z in metres, avoiding pole and antimeridian edge cases."""
    lat = F.radians(latitude)
    lng = F.radians(longitude)
    xy_radius = EARTH_RADIUS_M * F.cos(lat)
    return [xy_radius * F.cos(lng), xy_radius * F.sin(lng), EARTH_RADIUS_M * F.sin(lat)]

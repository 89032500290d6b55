"""Geospatial expressions. Latitudes and longitudes are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_009.0


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    return lat.between(-90, 90) & lon.between(-180, 180)


def haversine_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the great-circle distance in metres."""
    sin_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    half_chord = F.sqrt(
        sin_dlat * sin_dlat
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * sin_dlon * sin_dlon
    )
    return (
        2 * EARTH_RADIUS_M * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def cartesian_m(lat: Column, lon: Column) -> dict[str, Column]:
    """Return geocentric ``x``, ``y`` and ``z`` in metres, avoiding discontinuities at the poles and antimeridian."""
    xy_radius = EARTH_RADIUS_M * F.cos(F.radians(lat))
    return {
        "x": xy_radius * F.cos(F.radians(lon)),
        "y": xy_radius * F.sin(F.radians(lon)),
        "z": EARTH_RADIUS_M * F.sin(F.radians(lat)),
    }


def z_order(lat: Column, lon: Column) -> Column:
    """Return a Z-order (Morton) sort key that roughly preserves spatial locality, or null for invalid coordinates."""

    def spread_bits(fraction: Column) -> Column:
        # Parsing the binary digits as base 4 interleaves them with zero bits.
        return F.conv(F.bin(F.floor(fraction * 2**30)), 4, 10).cast("bigint")

    return F.when(
        is_valid_coordinate(lat, lon),
        spread_bits((lat + 90) / 360) * 2 + spread_bits((lon + 180) / 360),
    )

"""Geospatial expressions for coordinates and distances on a spherical Earth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtally.config import Box

EARTH_RADIUS_KM = 6371.0
GLOBAL_BOUNDS = Box(south=-90.0, north=90.0, west=-180.0, east=180.0)


def in_bounding_box(lat: Column, lon: Column, box: Box) -> Column:
    """Check whether a point is in a bounding box, edges included. Null and NaN coordinates never match."""
    return lat.between(box.south, box.north) & lon.between(box.west, box.east)


def has_coordinates(lat: Column, lon: Column) -> Column:
    """Check that neither coordinate is null, NaN or 0 (the sentinel for unknown)."""
    return (lat != 0) & (lon != 0) & ~F.isnan(lat) & ~F.isnan(lon)


def haversine_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the great-circle distance in kilometres, using the haversine formula."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def to_ecef_km(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert a point to Earth-centred, Earth-fixed (ECEF) ``x``, ``y`` and ``z`` coordinates in kilometres.

    An ECEF grid has no discontinuity at the antimeridian, and its cells do not shrink near the poles.
    """
    axis_distance = EARTH_RADIUS_KM * F.cos(F.radians(lat))
    return {
        "x": axis_distance * F.cos(F.radians(lon)),
        "y": axis_distance * F.sin(F.radians(lon)),
        "z": EARTH_RADIUS_KM * F.sin(F.radians(lat)),
    }


def z_order(lat: Column, lon: Column) -> Column:
    """Return a Z-order (Morton) sort key that approximately preserves spatial locality."""

    def spread_bits(degrees: Column) -> Column:
        # Parsing the binary digits as base 4 inserts a zero between adjacent bits.
        quantised = F.floor((degrees + 180) / 360 * (2**31 - 1))
        return F.conv(F.bin(quantised), 4, 10).cast("bigint")

    return spread_bits(lat) * 2 + spread_bits(lon)

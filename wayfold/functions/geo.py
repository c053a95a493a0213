"""Spherical geometry expressions. Latitudes and longitudes are column names or SQL expressions, in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371.0


def is_located(lat: str = "lat", lon: str = "lon") -> Column:
    """Check that coordinates are in range. Null and NaN never match, and the predicate supports Parquet pushdown."""
    return expr(f"{lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180")


def haversine_sql(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return `haversine_km` as a SQL string, for use inside lambda expressions."""
    lat_term = f"pow(sin(radians({lat_a} - {lat_b}) / 2), 2)"
    lon_term = f"cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_a} - {lon_b}) / 2), 2)"
    # For antipodal points, rounding can push the square root slightly above 1, where asin returns NaN.
    return f"({2 * EARTH_RADIUS_KM}D * nanvl(asin(sqrt({lat_term} + {lon_term})), pi() / 2))"


def haversine_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the great-circle distance between two valid points, or null if any coordinate is null."""
    return expr(haversine_sql(lat_a, lon_a, lat_b, lon_b))


def unit_vector(lat: str = "lat", lon: str = "lon") -> dict[str, Column]:
    """Return unit-sphere columns `x`, `y` and `z`, which need no special handling at the poles or antimeridian."""
    return {
        "x": expr(f"cos(radians({lat})) * cos(radians({lon}))"),
        "y": expr(f"cos(radians({lat})) * sin(radians({lon}))"),
        "z": expr(f"sin(radians({lat}))"),
    }


def latitude_sql(x: str, y: str, z: str) -> str:
    """Return SQL for the latitude of a vector, which need not be normalized."""
    return f"degrees(atan2({z}, hypot({x}, {y})))"


def longitude_sql(x: str, y: str) -> str:
    """Return SQL for the longitude of a vector, which need not be normalized."""
    return f"degrees(atan2({y}, {x}))"


def map_cell(cells_per_degree: int | str) -> dict[str, Column]:
    """Return columns `cell_y` and `cell_x` for the grid cell containing `lat` and `lon`."""
    return {
        "cell_y": expr(f"CAST(floor(lat * {cells_per_degree}) AS INT)"),
        "cell_x": expr(f"CAST(floor(lon * {cells_per_degree}) AS INT)"),
    }

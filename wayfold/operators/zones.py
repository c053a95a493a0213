"""Zone assignment: each point belongs to the zone of the nearest city centre."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import StructType

from wayfold.functions.batch_geometry import unit_vectors
from wayfold.functions.geo import haversine_sql, is_located
from wayfold.limits import Limit
from wayfold.operators.nearest import with_nearest_sites

_GRID_SIDE = 48


class ZoneIndex:
    """Spatial index of the usable cities (`zone_id, lat, lon` and any attributes), reusable across DataFrames.

    A directory within `Limit.LISTED_CITIES` is embedded as a small literal grid that lists the candidate nearest
    cities for each cell. Lookups then need no join or shuffle, and most need no distance comparison. A larger
    directory falls back to the distributed nearest-neighbour search, which gives the same results.
    """

    def __init__(self, cities: DataFrame) -> None:
        max_grid_cities = Limit.LISTED_CITIES.of(cities)
        self.cities = cities
        self._attributes = [
            name for name in cities.columns if name not in ("lat", "lon")
        ]
        city_rows = cities.orderBy("zone_id").limit(max_grid_cities + 1).collect()
        self._is_empty = not city_rows
        self._grid = (
            _CandidateGrid(city_rows, cities.schema)
            if 0 < len(city_rows) <= max_grid_cities
            else None
        )

    def assign(self, points: DataFrame) -> DataFrame:
        """Return the points with the attributes of their nearest city and the `distance_km` to it.

        Ties are broken by the lexicographically smallest `zone_id`. Points without valid coordinates are
        dropped, and the result is empty if there is no usable city.
        """
        located = points.filter(is_located())
        if self._grid is None:
            nearest = with_nearest_sites(located, self.cities, "zone_id").selectExpr(
                "*", "nearest[0].site_id AS zone_id"
            )
            matched = nearest.join(
                self.cities.selectExpr("zone_id", "struct(*) AS zone"), "zone_id"
            )
        else:
            matched = self._grid.with_zone(located)
        return matched.selectExpr(
            *points.columns,
            *(f"zone.{name}" for name in self._attributes),
            f"{haversine_sql('lat', 'lon', 'zone.lat', 'zone.lon')} AS distance_km",
        )

    def unassigned(self, points: DataFrame) -> DataFrame:
        """Return the points that `assign` drops."""
        return (
            points if self._is_empty else points.filter(~is_located().eqNullSafe(True))
        )


class _CandidateGrid:
    """A grid over the cities' bounding box, with large border cells that cover the rest of the globe."""

    def __init__(self, cities: list[Row], schema: StructType) -> None:
        # Deduplicate by coordinates: when cities share a centre, the first always wins the tie-break.
        _, first_indices = np.unique(
            [(city.lat, city.lon) for city in cities], axis=0, return_index=True
        )
        cities = [cities[index] for index in sorted(first_indices)]
        lats, lons = np.array([(city.lat, city.lon) for city in cities]).T
        lat_edges = _grid_edges(lats, 90.0)
        lon_edges = _grid_edges(lons, 180.0)
        candidate_mask = _candidate_city_mask(
            lat_edges, lon_edges, unit_vectors(lats, lons)
        )
        unique_masks, mask_index_by_cell = np.unique(
            candidate_mask, axis=0, return_inverse=True
        )
        self._cell = f"{_bucket_sql('lat', lat_edges)} * {_GRID_SIDE + 2} + {_bucket_sql('lon', lon_edges)}"
        self._constants = [
            _large_literal(
                [city.asDict() for city in cities], f"ARRAY<{schema.simpleString()}>"
            ).alias("all_cities"),
            _large_literal(
                [np.flatnonzero(mask).tolist() for mask in unique_masks],
                "ARRAY<ARRAY<INT>>",
            ).alias("city_lists"),
            _large_literal(mask_index_by_cell.ravel().tolist(), "ARRAY<INT>").alias(
                "list_of_cell"
            ),
        ]

    def with_zone(self, points: DataFrame) -> DataFrame:
        """Add a `zone` struct holding the nearest city's row. Cities are indexed in `zone_id` order."""
        distance_sql = haversine_sql(
            "lat", "lon", "all_cities.lat[number]", "all_cities.lon[number]"
        )
        nearest_sql = f"array_min(transform(candidates, number -> struct({distance_sql}, number AS number))).number"
        candidates_sql = f"city_lists[list_of_cell[CAST({self._cell} AS INT)]]"
        return (
            points.select("*", *self._constants)
            .selectExpr("*", f"{candidates_sql} AS candidates")
            .selectExpr(
                "*",
                f"all_cities[if(size(candidates) = 1, candidates[0], {nearest_sql})] AS zone",
            )
        )


def _large_literal(value: list, data_type: str) -> Column:
    """Pass a large literal to the JVM as a single JSON string, which the optimizer parses once."""
    return from_json(lit(json.dumps(value)), data_type)


def _grid_edges(degrees: np.ndarray, limit: float) -> np.ndarray:
    inner_edges = np.linspace(
        max(degrees.min() - 1, -limit), min(degrees.max() + 1, limit), _GRID_SIDE + 1
    )
    return np.concatenate([[-limit], inner_edges, [limit]])


def _bucket_sql(column: str, edges: np.ndarray) -> str:
    return f"width_bucket({column}, {edges[1]}D, {edges[-2]}D, {_GRID_SIDE})"


def _candidate_city_mask(
    lat_edges: np.ndarray, lon_edges: np.ndarray, cities: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of shape (cells, cities) marking the candidate nearest cities for each cell.

    A city is excluded if the whole cell lies beyond the bisector between it and the city nearest the cell's centre.
    """
    midpoints = [(edges[:-1] + edges[1:]) / 2 for edges in (lat_edges, lon_edges)]
    centres = unit_vectors(*np.meshgrid(*midpoints, indexing="ij"))
    heights, widths = np.meshgrid(np.diff(lat_edges), np.diff(lon_edges), indexing="ij")
    radii = np.radians(np.hypot(heights, widths) / 2).reshape(-1, 1)

    cosines = centres @ cities.T
    chord_distances = np.linalg.norm(cities[:, None] - cities[None, :], axis=2)[
        cosines.argmax(axis=1)
    ]
    return (
        cosines.max(axis=1, keepdims=True) - cosines <= radii * chord_distances + 1e-12
    )

"""Distance join: find pairs of points within a radius, anywhere on Earth, using an equi-join on grid cells.

The globe is divided into latitude bands, and each band into roughly square cells. Cells wrap around at the
antimeridian, and each polar band is a single cell. An indexed (right) point is assigned to one cell; a probe
(left) point is replicated to the cells that its search circle overlaps.

Large cells reduce replication and small cells reduce comparisons. The join counts the points first and
subdivides only the hot cells, so skew in one location adds no cost elsewhere.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from wayfold.functions.geo import EARTH_RADIUS_KM, haversine_sql
from wayfold.limits import Limit
from wayfold.operators.narrowing import filter_by_keys
from wayfold.operators.skew import (
    KeySalter,
    find_hot_keys,
    salted_join,
    two_sided_salted_join,
)
from wayfold.sources.workspace import materialize

# Widen the search by a metre so floating-point error cannot drop a pair that lies exactly on the radius.
_MARGIN_KM = 0.001

# Cell side lengths, in search circle diameters and in time slots.
_LARGE_CELLS, _SMALL_CELLS = 4, 1


def join_within_radius(
    left: DataFrame,
    right: DataFrame,
    radius_km: float,
    *,
    same: Sequence[str] = (),
    different: str | None = None,
    slots_apart: tuple[int, int] | None = None,
    where: str = "true",
) -> DataFrame:
    """Join geolocated rows at most `radius_km` apart, returning row structs `a` and `b` and `distance_km`.

    Cells that are skewed on either side are split across tasks. Both inputs are read more than once, so they should
    be materialized or cheap to recompute. Three kinds of predicate are pushed into the join to prune pairs early:

    - `same` names columns that must be equal.
    - `different` names a column that must differ, such as the owner of the points.
    - `slots_apart` gives inclusive bounds on `b.slot - a.slot`, where `slot` indexes fixed-length time buckets.

    `where` is any additional SQL predicate on `a` and `b`.
    """
    if not radius_km >= 0:
        raise ValueError(f"the radius must not be negative: {radius_km}")
    coarse_grid, fine_grid = (
        _Grid(radius_km, size, same, slots_apart)
        for size in (_LARGE_CELLS, _SMALL_CELLS)
    )
    indexed = coarse_grid.own_cell(right)
    probes = coarse_grid.touched_cells(left)
    salter = KeySalter(indexed, coarse_grid.keys, Limit.PAIRING_ROWS)
    if salter.is_needed:
        candidates = _join_with_hot_cells(
            indexed, probes, salter.hot, fine_grid, different
        )
    elif left is right:
        # In a self-join, a cell's probes are the indexed points of a few adjacent cells, so skip their skew check.
        candidates = salter.pair(indexed, probes)
    else:
        candidates = salted_join(probes, indexed, coarse_grid.keys)
    conditions = [
        f"a.{different} != b.{different}" if different else "true",
        (
            f"b.slot - a.slot BETWEEN {slots_apart[0]} AND {slots_apart[1]}"
            if slots_apart
            else "true"
        ),
        f"({where}) AND abs(a.lat - b.lat) <= {coarse_grid.reach}D AND distance_km <= {float(radius_km)}D",
    ]
    distance = f"{haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS distance_km"
    return candidates.selectExpr("a", "b", distance).filter(" AND ".join(conditions))


def prefilter_by_radius(
    points: DataFrame, centres: DataFrame, radius_km: float
) -> DataFrame:
    """Keep points in cells that overlap any centre's search circle, a superset of the points within the radius."""
    grid = _Grid(radius_km, _SMALL_CELLS, (), None)
    covering_cells = materialize(
        grid.touched_cells(centres).select(*grid.keys).distinct()
    )
    return filter_by_keys(grid.own_cell(points), covering_cells).select("b.*")


def _join_with_hot_cells(
    indexed: DataFrame,
    probes: DataFrame,
    hot_cells: DataFrame,
    fine_grid: _Grid,
    owner_col: str | None,
) -> DataFrame:
    """Join hot cells on the fine grid and the rest on the coarse grid, skipping a dominant owner's self-matches."""
    keys = fine_grid.keys
    hot_cells = _with_dominant_owner(hot_cells, indexed, keys, owner_col)
    # Extract the owner before the join: Spark's nested column pruning can drop a field that is read after it.
    probes, indexed = (
        df.withColumn("owner", col(side)[owner_col] if owner_col else lit(None)).join(
            hot_cells, keys, "left"
        )
        for side, df in (("a", probes), ("b", indexed))
    )
    is_hot_point = expr("key_rows IS NOT NULL AND (owner = sole_owner) IS NOT FALSE")
    is_hot_probe = expr("key_rows IS NOT NULL AND (owner != sole_owner) IS NOT FALSE")
    coarse_probes = probes.filter("key_rows IS NULL OR sole_owner IS NOT NULL").select(
        *keys, "a"
    )
    coarse_pairs = salted_join(
        coarse_probes, indexed.filter(~is_hot_point).select(*keys, "b"), keys
    )

    fine_indexed = fine_grid.own_cell(
        materialize(indexed.filter(is_hot_point).select("b.*"))
    )
    fine_probes = fine_grid.touched_parts(
        materialize(probes.filter(is_hot_probe).select(*keys, "a"))
    )
    fine_pairs = (
        _join_different_owners(fine_indexed, fine_probes, keys, owner_col)
        if owner_col
        else two_sided_salted_join(fine_indexed, fine_probes, keys)
    )
    return coarse_pairs.select("a", "b").union(fine_pairs.select("a", "b"))


def _with_dominant_owner(
    hot_cells: DataFrame, indexed: DataFrame, keys: list[str], owner_col: str | None
) -> DataFrame:
    """Add `sole_owner`: the owner without whose rows the cell would not be hot, or null if there is none."""
    cell_owners = (
        indexed.selectExpr(*keys, f"b.{owner_col} AS owner") if owner_col else None
    )
    hot_owners = (
        find_hot_keys(cell_owners, [*keys, "owner"], Limit.PAIRING_ROWS)
        if owner_col
        else None
    )
    if hot_owners is None:
        return hot_cells.withColumn("sole_owner", lit(None))
    dominant_owner = f"min(owner) FILTER (WHERE key_rows - own_rows <= {Limit.PAIRING_ROWS.of(indexed)}) AS sole_owner"
    owner_counts = hot_cells.join(
        hot_owners.withColumnRenamed("key_rows", "own_rows"), keys, "left"
    )
    return materialize(
        owner_counts.groupBy(*hot_cells.columns).agg(expr(dominant_owner))
    )


def _join_different_owners(
    indexed: DataFrame, probes: DataFrame, keys: list[str], owner_col: str
) -> DataFrame:
    """Join on cell keys. If one owner alone makes a cell hot, join distinct owners first to prune same-owner pairs."""
    with_owner = indexed.selectExpr("*", f"b.{owner_col} AS owner")
    if find_hot_keys(with_owner, [*keys, "owner"], Limit.PAIRING_ROWS) is None:
        return two_sided_salted_join(indexed, probes, keys)
    owner_probes = two_sided_salted_join(
        with_owner.select(*keys, "owner").distinct(), probes, keys
    ).filter(f"a.{owner_col} != owner")
    return two_sided_salted_join(with_owner, owner_probes, [*keys, "owner"])


class _Grid:
    """Generates join keys for one radius and cell size. Fine cells divide coarse ones evenly. Angles are in degrees."""

    def __init__(
        self,
        radius_km: float,
        cell_size: int,
        same: Sequence[str],
        slots_apart: tuple[int, int] | None,
    ) -> None:
        self.reach = min(
            math.degrees((radius_km + _MARGIN_KM) / EARTH_RADIUS_KM), 180.0
        )
        self.keys = [*same, "band", "cell", *(["period"] if slots_apart else [])]
        self._axes = self.keys[len(same) :]
        self._size = cell_size
        self._parts = _LARGE_CELLS // cell_size
        self._slots_apart = slots_apart

    def own_cell(self, points: DataFrame) -> DataFrame:
        """Return each row as struct `b`, with the join keys of its containing cell."""
        band = self._band("lat")
        num_cells = self._cells_in(band)
        indexed = points.selectExpr(
            "*",
            f"{band} AS band",
            f"pmod({self._cell('lon', num_cells)}, {num_cells}) AS cell",
        )
        if self._slots_apart:
            indexed = indexed.selectExpr("*", f"{self._period(0)} AS period")
        return indexed.selectExpr(
            *self.keys, f"struct({', '.join(points.columns)}) AS b"
        )

    def touched_cells(self, points: DataFrame) -> DataFrame:
        """Return each row as struct `a`, replicated with the join keys of every cell that could contain a match."""
        south = self._band(f"greatest(lat - {self.reach}D, -90)")
        north = self._band(f"least(lat + {self.reach}D, 90)")
        # Longitude half-width of the search circle; 180 degrees if it contains a pole.
        sine = f"least({math.sin(math.radians(self.reach))}D / cos(radians(lat)), 1)"
        delta_lon = f"if(abs(lat) + {self.reach}D >= 90, 180, degrees(asin({sine})))"
        west = self._cell("lon - sweep", "cells")
        east = self._cell("lon + sweep", "cells")
        probes = (
            points.selectExpr(
                "*",
                f"{delta_lon} AS sweep",
                f"explode(sequence({south}, {north})) AS band",
            )
            .selectExpr("*", f"{self._cells_in('band')} AS cells")
            .selectExpr(
                "*",
                f"explode(sequence({west}, least({east}, {west} + cells - 1))) AS unwrapped",
            )
            .selectExpr("*", "pmod(unwrapped, cells) AS cell")
        )
        if self._slots_apart:
            earliest, latest = map(self._period, self._slots_apart)
            probes = probes.selectExpr(
                "*", f"explode(sequence({earliest}, {latest})) AS period"
            )
        return probes.selectExpr(
            *self.keys, f"struct({', '.join(points.columns)}) AS a"
        )

    def touched_parts(self, coarse_probes: DataFrame) -> DataFrame:
        """Expand each coarse-cell probe into one row per subcell that could contain a match."""
        fine_probes = self.touched_cells(
            coarse_probes.select("a.*", struct(*self._axes).alias("large_cell"))
        )
        in_parent_cell = " AND ".join(
            f"floor({axis} / {self._parts}) = a.large_cell.{axis}"
            for axis in self._axes
        )
        return fine_probes.filter(in_parent_cell).withColumn(
            "a", col("a").dropFields("large_cell")
        )

    def _band(self, lat: str) -> str:
        return f"floor(floor({lat} / {2 * self.reach}D) / {self._size})"

    def _cells_in(self, band: str) -> str:
        height = 2 * self.reach * _LARGE_CELLS
        poleward_edge = (
            f"least((abs(floor({band} / {self._parts}) + 0.5D) + 0.5D) * {height}D, 90)"
        )
        return f"({self._parts} * greatest(floor({360 / height}D * cos(radians({poleward_edge}))), 1))"

    def _period(self, slot_offset: int) -> str:
        return f"floor((slot + {slot_offset}) / {self._size})"

    @staticmethod
    def _cell(lon: str, num_cells: str) -> str:
        return f"floor(({lon} + 180) / 360 * {num_cells})"

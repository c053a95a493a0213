"""Exact k-nearest-neighbour join between two point sets of any size, without a search radius.

If there are few enough sites, they are broadcast and the points are not shuffled. Otherwise the points are
partitioned into a hierarchical grid. Each cell inherits its parent's candidate sites and prunes those that can't be
nearest to any of its points: if `k` sites lie within some distance of the cell's centre, any site beyond that
distance plus the cell's diameter can be dropped. A cell stops subdividing once one task can search its candidates,
so dense areas get fine cells while oceans stay coarse. Distances are chord lengths through the sphere, so the poles
and the antimeridian need no special handling.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from wayfold.functions.batch_geometry import CHORD_TOLERANCE, with_closest_sites
from wayfold.functions.geo import unit_vector
from wayfold.limits import Limit
from wayfold.operators.ranking import top_n_per_group
from wayfold.operators.skew import repartition_by_keys
from wayfold.sources.workspace import materialize

# Search several Arrow batches at once to amortise the cost of pruning sites over more points.
_BATCHES_PER_SEARCH = 10

# Cell side lengths in degrees, from a single global cell down to five centimetres.
_CELL_DEGREES = [512 / 8**level for level in range(11)]
_SITE_COLUMNS = ["site_id", "lat", "lon"]


def with_nearest_sites(
    points: DataFrame, sites: DataFrame, id_column: str, k: int = 1
) -> DataFrame:
    """Add `nearest`: the `k` closest sites as structs of `distance_km` and `site_id`, closest first.

    Both inputs must have valid `lat` and `lon`. Ties go to the smaller id. The result is empty if there are no sites.
    """
    neighbour_type = (
        StructType()
        .add("distance_km", DoubleType())
        .add("site_id", sites.schema[id_column].dataType)
    )
    schema = StructType(
        [*points.schema, StructField("nearest", ArrayType(neighbour_type))]
    )
    # Among sites with identical coordinates, only the `k` smallest ids can be selected.
    sites = top_n_per_group(
        sites.withColumnRenamed(id_column, "site_id"), ["lat", "lon"], ["site_id"], k
    ).select(_SITE_COLUMNS)

    max_broadcast = Limit.BROADCAST_SITES.of(sites)
    collected_sites = sites.limit(max_broadcast + 1).toArrow()
    if len(collected_sites) > max_broadcast:
        return _search_by_cell(materialize(points), sites, k, schema)
    return _search_map_side(
        points if len(collected_sites) else points.limit(0), collected_sites, k, schema
    )


def _search_map_side(
    points: DataFrame, sites: pa.Table, k: int, schema: StructType
) -> DataFrame:
    broadcast_sites = points.sparkSession.sparkContext.broadcast(sites)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_SEARCH)):
            yield from with_closest_sites(
                pa.Table.from_batches(chunk), broadcast_sites.value, k
            ).to_batches()

    return points.mapInArrow(search, schema)


def _search_by_cell(
    points: DataFrame, sites: DataFrame, k: int, schema: StructType
) -> DataFrame:
    """Cogroup and search each leaf cell's points and candidates, splitting the points of dense cells into blocks."""
    point_blocks, site_blocks = [], []
    for level, cells, candidates in _iter_leaf_cells(points, sites, k):
        cells = cells.selectExpr(
            "cell", f"ceil(points / {Limit.SEARCH_POINTS.of(points)}) AS blocks"
        )
        cell_points = points.selectExpr(
            "*", "xxhash64(*) AS lot", f"{_cell_id_sql(level)} AS cell"
        ).join(cells, "cell")
        point_blocks.append(
            cell_points.selectExpr(
                *points.columns, "cell", "pmod(lot, blocks) AS block"
            )
        )
        cell_sites = candidates.join(cells, "cell")
        site_blocks.append(
            cell_sites.selectExpr(
                *_SITE_COLUMNS, "cell", "explode(sequence(0, blocks - 1)) AS block"
            )
        )

    def search(block: pa.Table, candidates: pa.Table) -> pa.Table:
        return with_closest_sites(block.drop_columns(["cell", "block"]), candidates, k)

    left, right = (
        repartition_by_keys(
            reduce(DataFrame.unionByName, blocks), "cell", "block"
        ).groupBy("cell", "block")
        for blocks in (point_blocks, site_blocks)
    )
    return left.cogroup(right).applyInArrow(search, schema)


def _iter_leaf_cells(
    points: DataFrame, sites: DataFrame, k: int
) -> Iterator[tuple[int, DataFrame, DataFrame]]:
    """Yield each grid level, its leaf cells, and the candidate sites of all cells at that level."""
    candidates = materialize(
        sites.withColumns({**unit_vector(), "cell": expr(_cell_id_sql(0))})
    )
    pending_points = points
    max_level = len(_CELL_DEGREES) - 1
    max_sites = Limit.SEARCH_SITES.of(sites)
    for level in range(1, max_level + 1):
        candidates = materialize(
            _prune_candidates(
                candidates, materialize(_bounding_balls(pending_points, level)), k
            )
        )
        cells = materialize(
            candidates.groupBy("cell", "points", "diameter").agg(
                expr(
                    f"count(*) <= {max_sites} OR diameter = 0 OR {level == max_level} AS settled"
                )
            )
        )
        yield level, cells.filter("settled"), candidates
        pending_cells = cells.filter("NOT settled")
        if pending_cells.isEmpty():
            return
        pending_points = points.withColumn("cell", expr(_cell_id_sql(level))).join(
            pending_cells, "cell", "left_semi"
        )
        candidates = candidates.join(pending_cells, "cell", "left_semi")


def _cell_id_sql(level: int) -> str:
    """Return SQL that packs the level, row and column of a point's grid cell into a single id."""
    cell_size = f"{_CELL_DEGREES[level]}D"
    return f"shiftleft({level}L, 59) + shiftleft(floor((lat + 90) / {cell_size}), 30) + floor((lon + 180) / {cell_size})"


def _bounding_balls(points: DataFrame, level: int) -> DataFrame:
    """Compute a bounding ball around the points in each non-empty cell at the given level."""
    return (
        points.selectExpr(
            "lat",
            "lon",
            f"{_cell_id_sql(level - 1)} AS parent",
            f"{_cell_id_sql(level)} AS cell",
        )
        .withColumns(unit_vector())
        .groupBy("parent", "cell")
        .agg(
            expr("count(*) AS points"),
            *(
                expr(f"(min({axis}) + max({axis})) / 2 AS centre_{axis}")
                for axis in "xyz"
            ),
            expr(
                "hypot(hypot(max(x) - min(x), max(y) - min(y)), max(z) - min(z)) AS diameter"
            ),
        )
    )


def _prune_candidates(candidates: DataFrame, cells: DataFrame, k: int) -> DataFrame:
    """Join each parent's candidates to its child cells (at most 64) and drop those beyond the distance bound."""
    parent_candidates = candidates.selectExpr(*_SITE_COLUMNS, *"xyz", "cell AS parent")
    chord_distance = (
        f"sqrt({' + '.join(f'pow({axis} - centre_{axis}, 2)' for axis in 'xyz')})"
    )
    # Taking the closest site in each of `k` hash buckets bounds the k-th nearest distance without a sort.
    distance_bounds = (
        parent_candidates.join(cells, "parent")
        .groupBy(*cells.columns, expr(f"pmod(xxhash64(site_id), {k}) AS share"))
        .agg(expr(f"min({chord_distance}) AS closest"))
        .groupBy(*cells.columns)
        .agg(expr(f"if(count(*) = {k}, max(closest), double('inf')) AS reach"))
    )
    return (
        parent_candidates.join(materialize(distance_bounds), "parent")
        .filter(f"{chord_distance} <= reach + diameter + {CHORD_TOLERANCE}D")
        .select(*_SITE_COLUMNS, *"xyz", "cell", "points", "diameter")
    )

"""Count user pairs within a radius without enumerating them (the dual-tree method of Gray and Moore, 2001).

Users are grouped by zone and grid cell. Two cells entirely within range of each other contribute the product of
their sizes, and two entirely out of range are pruned. Only cell pairs that straddle the radius are subdivided and
compared again, down to individual coordinates if needed. A cell is identified by its smallest user id.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wayfold.functions.geo import EARTH_RADIUS_KM, haversine_km
from wayfold.operators.proximity import join_within_radius
from wayfold.operators.ranking import with_global_index
from wayfold.operators.skew import two_sided_salted_join
from wayfold.operators.social import FRIEND_RADIUS_KM, POSITION_COLUMNS
from wayfold.operators.totals import sum_by_key
from wayfold.sources.workspace import materialize

_KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
_MIN_CELL_KM = 0.001
# Pad bounding circles so floating-point error cannot misclassify a pair that lies exactly on the radius.
_MARGIN_KM = 1e-9
# Subdivisions per bounding box axis. A cell with no more users than subcells is split by exact coordinates instead.
_SPLITS_PER_AXIS = 8


def count_nearby_pairs(
    users: DataFrame, radius_km: float = FRIEND_RADIUS_KM
) -> DataFrame:
    """Count user pairs within the radius, returning `zone_id, pairs`.

    Each pair is attributed to the zone of its smaller user id. `users` should be materialized positions with zones.
    """
    cell_km = max(radius_km, _MIN_CELL_KM)
    cell_degrees = f"{cell_km / _KM_PER_DEGREE}D"
    members = users.selectExpr(
        *POSITION_COLUMNS,
        _subcell_sql(
            "0L",
            "zone_id",
            f"floor(lat / {cell_degrees})",
            f"floor(lon / {cell_degrees})",
        ),
    )
    cells = _summarize_cells(members)
    cell_pairs = join_within_radius(
        cells, cells, radius_km + 1.5 * cell_km, where="a.id <= b.id"
    )
    counts, interleaved_members = [], []
    while True:
        classified = materialize(_judge(cell_pairs, radius_km))
        statuses = {
            row.verdict for row in classified.select("verdict").distinct().collect()
        }
        members = members.join(cells.drop("lat", "lon"), "part")
        counts.append(
            classified.filter("verdict = 'counted'").select("zone_id", "pairs")
        )
        if "mingled" in statuses:
            interleaved_cells = classified.filter("verdict = 'mingled'").selectExpr(
                "pair", "explode(pair.id) AS id"
            )
            interleaved_members.append(
                two_sided_salted_join(
                    materialize(members.select("id", "user_id")),
                    interleaved_cells,
                    ["id"],
                )
            )
        if "cut" not in statuses:
            break
        boundary_pairs = classified.filter("verdict = 'cut'").select("pair")
        members = materialize(
            _subdivide_cells(
                members.join(
                    boundary_pairs.selectExpr("explode(pair.id) AS id"),
                    "id",
                    "left_semi",
                )
            )
        )
        cells = _summarize_cells(members)
        cell_pairs = _pair_subcells(boundary_pairs, cells)
    if interleaved_members:
        counts.append(
            _count_pairs_by_rank_sum(reduce(DataFrame.unionByName, interleaved_members))
        )
    return sum_by_key(counts, ["zone_id"])


def _subcell_sql(parent: str, zone: str, row: str, column: str) -> str:
    return f"struct({parent} AS parent, {zone} AS zone_id, double({row}) AS y, double({column}) AS x) AS part"


def _summarize_cells(members: DataFrame) -> DataFrame:
    """Compute each `part`'s user count, user id range, bounding box and bounding circle around `lat, lon`."""
    user_aggs = "count(*) AS users", "min(user_id) AS id", "max(user_id) AS last_id"
    bbox_aggs = (
        "min(lat) AS south",
        "min(lon) AS west",
        "max(lat) - min(lat) AS height",
        "max(lon) - min(lon) AS width",
    )
    bounding_radius = f"if(height + width = 0, 0, {_KM_PER_DEGREE}D * hypot(height, width) / 2 + {_MARGIN_KM}D) AS reach_km"
    summaries = members.groupBy("part").agg(*map(expr, user_aggs + bbox_aggs))
    return materialize(
        summaries.selectExpr(
            "*", "south + height / 2 AS lat", "west + width / 2 AS lon", bounding_radius
        )
    )


def _subdivide_cells(members: DataFrame) -> DataFrame:
    row, column = (
        f"if(users <= {_SPLITS_PER_AXIS**2} OR {extent} = 0, {axis}, least(floor({_SPLITS_PER_AXIS} * ({axis} - {origin}) / {extent}), {_SPLITS_PER_AXIS - 1}))"
        for axis, origin, extent in (
            ("lat", "south", "height"),
            ("lon", "west", "width"),
        )
    )
    return members.selectExpr(
        *POSITION_COLUMNS, _subcell_sql("id", "part.zone_id", row, column)
    )


def _pair_subcells(parent_pairs: DataFrame, subcells: DataFrame) -> DataFrame:
    pairs = parent_pairs.selectExpr("pair[0].id AS a_parent", "pair[1].id AS b_parent")
    for side in "ab":
        children = subcells.selectExpr(
            f"part.parent AS {side}_parent", f"struct(*) AS {side}"
        )
        pairs = pairs.join(children, f"{side}_parent")
    unique_pairs = pairs.filter("a_parent != b_parent OR a.id <= b.id")
    return unique_pairs.withColumn(
        "distance_km", haversine_km("a.lat", "a.lon", "b.lat", "b.lon")
    )


def _judge(pairs: DataFrame, radius_km: float) -> DataFrame:
    """Classify cell pairs, summing `pairs` for the resolved ones and keeping each unresolved `pair`.

    A pair is `cut` if it straddles the radius. An in-range pair is `mingled` if its zones differ and its user id
    ranges overlap, so which zone holds the smaller id depends on the individual users.
    """
    status_expr = f"""CASE WHEN distance_km + a.reach_km + b.reach_km > {float(radius_km)}D THEN 'cut'
                       WHEN a.part.zone_id != b.part.zone_id AND a.last_id > b.id AND b.last_id > a.id THEN 'mingled'
                       ELSE 'counted' END AS verdict"""
    classified = pairs.filter(
        f"distance_km - a.reach_km - b.reach_km <= {float(radius_km)}D"
    ).selectExpr(
        status_expr,
        "sort_array(array(struct(a.id, a.part.zone_id, a.users), struct(b.id, b.part.zone_id, b.users))) AS two",
        "if(a.id = b.id, a.users * (a.users - 1) DIV 2, a.users * b.users) AS pairs",
    )
    output_exprs = (
        "verdict",
        "two[0].zone_id AS zone_id",
        "if(verdict = 'counted', NULL, two) AS pair",
        "pairs",
    )
    return sum_by_key(
        [classified.selectExpr(*output_exprs)], ["verdict", "zone_id", "pair"]
    )


def _count_pairs_by_rank_sum(members: DataFrame) -> DataFrame:
    """Split the pair count of two cells with interleaved user ids between their zones.

    With both cells' users ranked together by id, the second cell's rank sum equals its internal pair count plus
    the number of cross-cell pairs whose smaller id is in the first cell.
    """
    ranked = with_global_index(materialize(members), ["pair", "user_id"])
    rank_sums = ranked.groupBy("pair").agg(
        expr("min(position) AS start"),
        expr("sum(if(id = pair[1].id, position, 0)) AS positions"),
    )
    first_zone_count = "positions - pair[1].users * start - pair[1].users * (pair[1].users - 1) DIV 2 AS led"
    unpivot_expr = "stack(2, pair[0].zone_id, led, pair[1].zone_id, pair[0].users * pair[1].users - led) AS (zone_id, pairs)"
    return rank_sums.selectExpr("pair", first_zone_count).selectExpr(unpivot_expr)

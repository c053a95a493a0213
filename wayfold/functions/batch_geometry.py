"""Nearest-neighbour and geometric median kernels that run inside Spark tasks on Arrow batches of bounded size."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from wayfold.functions.geo import EARTH_RADIUS_KM

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Floating-point tolerances for unit-sphere chord lengths and for cosines.
CHORD_TOLERANCE = 1e-12
_COSINE_TOLERANCE = 1e-14

_MAX_COMPARISONS = 100_000

# A median is accepted once no input point can improve its mean distance beyond these relative and absolute tolerances.
MEDIAN_FACTOR, MEDIAN_SLACK_KM = 1.005, 0.005
# Clamp smaller angles to this value (about half a metre) to cap the inverse-distance weights.
MIN_ARC = 1e-7
_CONVERGENCE_TOLERANCE = 1e-4


def with_closest_sites(points: pa.Table, sites: pa.Table, k: int) -> pa.Table:
    """Append a `nearest` column with each point's `k` nearest sites (`distance_km`, `site_id`), breaking ties by ID."""
    sites, k = sites.sort_by("site_id"), min(k, len(sites))
    point_coords = _to_lat_lon_array(points)
    site_coords = _to_lat_lon_array(sites)
    nearest_idx = np.empty((len(point_coords), k), np.int64)
    distances = np.empty((len(point_coords), k))

    for point_idx, site_idx in _iter_candidate_pairs(
        unit_vectors(*point_coords.T).T.copy(), unit_vectors(*site_coords.T).T.copy(), k
    ):
        pair_km = _haversine_km(point_coords[point_idx], site_coords[site_idx])
        order = np.lexsort((site_idx, pair_km, point_idx))
        group, starts = np.unique(point_idx[order], return_index=True)
        top_k = order[starts[:, None] + np.arange(k)]
        nearest_idx[group], distances[group] = site_idx[top_k], pair_km[top_k]

    site_ids = sites["site_id"].take(nearest_idx.ravel()).combine_chunks()
    neighbours = pa.StructArray.from_arrays(
        [distances.ravel(), site_ids], ["distance_km", "site_id"]
    )
    return points.append_column(
        "nearest",
        pa.ListArray.from_arrays(np.arange(len(point_coords) + 1) * k, neighbours),
    )


def _iter_candidate_pairs(
    points: np.ndarray, sites: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the point and site indices of candidate nearest-neighbour pairs, one group of points at a time.

    Both inputs hold one unit vector per column. Groups are bisected until they are cheap to compare with their
    candidates. If `k` sites lie within some radius of a group's centre, sites beyond that radius plus
    the group's diameter are pruned.
    """
    stack = (
        [(np.arange(points.shape[1]), np.arange(sites.shape[1]))] if points.size else []
    )
    while stack:
        group, candidates = stack.pop()
        xyz = points.take(group, axis=1)
        low = xyz.min(axis=1, keepdims=True)
        high = xyz.max(axis=1, keepdims=True)
        chords = np.linalg.norm(
            sites.take(candidates, axis=1) - (low + high) / 2, axis=0
        )
        radius = np.partition(chords, k - 1)[k - 1]
        candidates = candidates[
            chords <= radius + np.linalg.norm(high - low) + CHORD_TOLERANCE
        ]
        if len(group) > 1 and len(group) * len(candidates) > _MAX_COMPARISONS:
            split_order = group[
                np.argpartition(xyz[np.argmax(high - low)], len(group) // 2)
            ]
            stack += [(half, candidates) for half in np.array_split(split_order, 2)]
        else:
            cosines = xyz.T @ sites.take(candidates, axis=1)
            cutoff = (
                cosines.max(axis=1)
                if k == 1
                else np.partition(cosines, -k, axis=1)[:, -k]
            )
            point_idx, site_idx = np.divmod(
                np.flatnonzero(cosines >= cutoff[:, None] - _COSINE_TOLERANCE),
                len(candidates),
            )
            yield group[point_idx], candidates[site_idx]


def geometric_medians(spot_lists: pa.Array) -> pa.Array:
    """Compute the geometric median (`lat, lon`) of each list of `weight, lat, lon` points, and the `mean_km` to it.

    The mean distance is convex inside the sphere, so its tangent plane at any estimate gives a lower bound at every
    input point. Weiszfeld iterations run while they improve the estimate, then the point with the smallest lower
    bound is tried. A list has converged when the bounds prove that no input point is better beyond the tolerance.
    """
    points = pa.Table.from_struct_array(spot_lists.flatten())
    sizes = spot_lists.value_lengths().to_numpy()
    xyz, weights = (
        unit_vectors(*_to_lat_lon_array(points).T),
        points["weight"].to_numpy(),
    )
    starts = np.cumsum(sizes) - sizes
    norm_weights, lower_bounds = weights / np.add.reduceat(weights, starts).repeat(
        sizes
    ), np.zeros(len(points))
    estimates = _normalize_vectors(
        np.add.reduceat(norm_weights[:, None] * xyz, starts), xyz[starts]
    )
    best = estimates.copy()
    best_km = np.full(len(sizes), np.inf)
    active = np.arange(len(sizes))

    while len(active):
        starts, group_ids = np.cumsum(sizes) - sizes, np.repeat(
            np.arange(len(sizes)), sizes
        )
        offsets = xyz - estimates[group_ids]
        arcs = 2 * np.arcsin(np.minimum(np.linalg.norm(offsets, axis=1) / 2, 1))
        step_weights = norm_weights / np.maximum(np.sin(arcs), MIN_ARC)
        mean_km = EARTH_RADIUS_KM * np.add.reduceat(norm_weights * arcs, starts)
        descents = np.add.reduceat(step_weights[:, None] * offsets, starts)
        lower_bounds = np.maximum(
            lower_bounds,
            mean_km[group_ids]
            - EARTH_RADIUS_KM * (descents[group_ids] * offsets).sum(axis=1),
        )

        made_progress = (mean_km + MEDIAN_SLACK_KM) * _CONVERGENCE_TOLERANCE < best_km[
            active
        ] - mean_km
        is_better = mean_km < best_km[active]
        best[active[is_better]], best_km[active[is_better]] = (
            estimates[is_better],
            mean_km[is_better],
        )
        min_bounds = np.minimum.reduceat(lower_bounds, starts)
        candidates = xyz[
            np.maximum.reduceat(
                np.arange(len(xyz)) * (lower_bounds == min_bounds[group_ids]), starts
            )
        ]
        steps = np.add.reduceat(
            step_weights[:, None]
            * (xyz + (1 - np.cos(arcs))[:, None] * estimates[group_ids]),
            starts,
        )
        estimates = _normalize_vectors(steps * made_progress[:, None], candidates)

        unconverged = made_progress | (
            MEDIAN_FACTOR * min_bounds + MEDIAN_SLACK_KM < best_km[active]
        )
        active = active[unconverged]
        sizes = sizes[unconverged]
        estimates = estimates[unconverged]
        xyz, norm_weights, lower_bounds = (
            values[unconverged[group_ids]]
            for values in (xyz, norm_weights, lower_bounds)
        )

    x, y, z = best.T
    lat = np.degrees(np.arctan2(z, np.hypot(x, y)))
    lon = np.degrees(np.arctan2(y, x))
    return pa.StructArray.from_arrays([lat, lon, best_km], ["lat", "lon", "mean_km"])


def _normalize_vectors(vectors: np.ndarray, defaults: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length, falling back to `defaults` for zero vectors."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=defaults.copy(), where=norms > 0)


def unit_vectors(lats: np.ndarray, lons: np.ndarray) -> np.ndarray:
    """Convert coordinates in degrees to unit vectors, one `x, y, z` row per position."""
    lats = np.radians(lats).ravel()
    lons = np.radians(lons).ravel()
    return np.column_stack(
        [np.cos(lats) * np.cos(lons), np.cos(lats) * np.sin(lons), np.sin(lats)]
    )


def _to_lat_lon_array(table: pa.Table) -> np.ndarray:
    return np.column_stack([table["lat"].to_numpy(), table["lon"].to_numpy()])


def _haversine_km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    hav_deltas = np.sin(np.radians(a - b) / 2) ** 2
    hav_angle = (
        hav_deltas[..., 0]
        + np.cos(np.radians(a[..., 0]))
        * np.cos(np.radians(b[..., 0]))
        * hav_deltas[..., 1]
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(hav_angle, 1)))

"""Per-task step of the grouped prefix join: find the links between two bounded slices of sets."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TILE_RESULT_SCHEMA = "set_id BIGINT, root BIGINT, links BIGINT"

_PRODUCT_COLUMNS = 2048


def join_tile(percent: int, tile: pa.Table) -> pa.Table:
    """Join a tile's left sets to its `on_right` sets by Jaccard similarity, or self-join a `diagonal` tile.

    Pairs never leave the task. Each linked set is returned once, with the `root` of its connected component within
    the tile and `links`, the number of documents it matches in the tile.
    """
    is_diagonal = tile["diagonal"][0].as_py()
    left = _Slice.of(tile.filter(pc.invert(tile["on_right"])))
    right = left if is_diagonal else _Slice.of(tile.filter(tile["on_right"]))

    candidates = _find_candidate_group_pairs(left.groups, right.groups, percent)[
        np.ix_(left.group_numbers, right.group_numbers)
    ]
    if is_diagonal:
        np.fill_diagonal(candidates, False)
    row_mask = candidates.any(axis=1)
    column_mask = candidates.any(axis=0)
    left_sets = left.members.filter(row_mask)
    right_sets = right.members.filter(column_mask)
    similar = _meets_jaccard_threshold(
        _count_overlaps(left_sets["tokens"], right_sets["tokens"]),
        left_sets,
        right_sets,
        percent,
    )
    linked = similar & candidates[np.ix_(row_mask, column_mask)]

    # In a diagonal tile, row i and column i are the same set.
    adjacency = linked | np.eye(len(left_sets), dtype=bool) if is_diagonal else linked
    left_roots, right_roots = _find_component_roots(
        adjacency, left_sets["set_id"].to_numpy()
    )
    results = np.stack(
        [
            left_sets["set_id"].to_numpy(),
            left_roots,
            linked @ right_sets["copies"].to_numpy(),
        ]
    )
    if not is_diagonal:
        results = np.hstack(
            [
                results,
                [
                    right_sets["set_id"].to_numpy(),
                    right_roots,
                    left_sets["copies"].to_numpy() @ linked,
                ],
            ]
        )
    return pa.table(list(results[:, results[2] > 0]), ["set_id", "root", "links"])


@dataclass(frozen=True)
class _Slice:
    """One side of a tile: its member sets, one representative per group, and each member's index into `groups`."""

    members: pa.Table
    groups: pa.Table
    group_numbers: np.ndarray

    @classmethod
    def of(cls, members: pa.Table) -> _Slice:
        _, first_indices, group_numbers = np.unique(
            members["group_id"].to_numpy(), return_index=True, return_inverse=True
        )
        return cls(
            members,
            members.select(["size", "prefix", "shared"]).take(first_indices),
            group_numbers,
        )


def _find_candidate_group_pairs(
    left: pa.Table, right: pa.Table, percent: int
) -> np.ndarray:
    """Return a mask of the group pairs that share a prefix token and have enough tokens to reach the threshold."""
    max_overlaps = np.minimum.outer(
        left["shared"].to_numpy(), right["shared"].to_numpy()
    ).astype(np.int64)
    return (
        _count_overlaps(left["prefix"], right["prefix"]) > 0
    ) & _meets_jaccard_threshold(max_overlaps, left, right, percent)


def _meets_jaccard_threshold(
    overlaps: np.ndarray, left: pa.Table, right: pa.Table, percent: int
) -> np.ndarray:
    return (100 + percent) * overlaps >= percent * np.add.outer(
        left["size"].to_numpy(), right["size"].to_numpy()
    )


def _count_overlaps(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Count the tokens shared by each pair of left and right lists, using a product of incidence matrices."""
    left_tokens = pc.unique(pc.list_flatten(left))
    common_tokens = left_tokens.filter(
        pc.is_in(left_tokens, pc.unique(pc.list_flatten(right)))
    )

    def iter_incidence_blocks(token_lists: pa.ChunkedArray):
        rows = pc.list_parent_indices(token_lists.combine_chunks()).to_numpy()
        columns = (
            pc.index_in(pc.list_flatten(token_lists), common_tokens)
            .fill_null(-1)
            .to_numpy()
        )
        for start in range(0, len(common_tokens), _PRODUCT_COLUMNS):
            in_block = (columns >= start) & (columns < start + _PRODUCT_COLUMNS)
            matrix = np.zeros(
                (len(token_lists), min(_PRODUCT_COLUMNS, len(common_tokens) - start)),
                np.float32,
            )
            matrix[rows[in_block], columns[in_block] - start] = 1
            yield matrix

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for left_block, right_block in zip(
        iter_incidence_blocks(left), iter_incidence_blocks(right)
    ):
        overlaps += (left_block @ right_block.T).astype(np.int64)
    return overlaps


def _find_component_roots(
    adjacency: np.ndarray, row_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label each linked row and column with the id of its component's first row, using breadth-first search."""
    row_roots = np.zeros(adjacency.shape[0], np.int64)
    column_roots = np.zeros(adjacency.shape[1], np.int64)
    unvisited_rows = adjacency.any(axis=1)
    unvisited_columns = adjacency.any(axis=0)
    while unvisited_rows.any():
        rows = np.flatnonzero(unvisited_rows)[:1]
        root = row_ids[rows[0]]
        while len(rows):
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & unvisited_columns)
            row_roots[rows], unvisited_rows[rows] = root, False
            column_roots[columns], unvisited_columns[columns] = root, False
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & unvisited_rows)
    return row_roots, column_roots

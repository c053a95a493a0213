"""Support vector machine (SVM) for words, using the gap-weighted subsequence kernel (Lodhi et al., 2002).

Two words are similar if they share short character subsequences. Gaps only reduce the weight of a match, which makes
the kernel robust to character insertions and deletions.

The SVM is fitted in the span of a set of landmark words (the Nyström method). The model is a weighted sum of the
landmarks' subsequences, precomputed into one table so that scoring cost is independent of the number of landmarks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

from wayfold.llm.arrays import concat_ranges, lengths_to_run_ids, run_sums, splitmix64
from wayfold.llm.words import Letters

LENGTHS = (3, 4)
MAX_SKIPPED = 2
DECAY = 0.6

_TABLE_BITS = 20
# (character offsets relative to the first character, weight) for each subsequence pattern.
_PATTERNS = [
    ((0, *rest), DECAY ** (rest[-1] + 1 - length))
    for length in LENGTHS
    for rest in combinations(range(1, length + MAX_SKIPPED), length - 1)
]


@dataclass(frozen=True)
class SubsequenceSVM:
    """Linear model with one weight per hashed subsequence and a bias term."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, words: Sequence[str], costs: np.ndarray, landmarks: Sequence[str]
    ) -> SubsequenceSVM:
        """Minimise the squared hinge loss. Each cost's sign is the class label and its magnitude the sample weight."""
        weights = np.zeros(1 << _TABLE_BITS, np.float32)
        if not len(landmarks):
            return cls(weights, -1.0)
        eigenvalues, eigenvectors = np.linalg.eigh(
            compute_kernel(landmarks, landmarks).astype(np.float64)
        )
        whitening = (eigenvectors / np.sqrt(eigenvalues.clip(min=1e-3))).astype(
            np.float32
        )
        solution = _solve_newton(compute_kernel(words, landmarks) @ whitening, costs)
        landmark_ids, features, values = _entries(landmarks)
        np.add.at(weights, features, values * (whitening @ solution[:-1])[landmark_ids])
        return cls(weights, float(solution[-1]))

    def margins(self, words: pa.Array) -> np.ndarray:
        """Return each word's decision value: about 1 for the positive class and -1 or less for the negative class."""
        letters = Letters.of(words)
        char_scores = np.zeros(len(letters.points), np.float32)
        for features, in_bounds, weight in _hash_subsequences(letters):
            char_scores += self.weights[features] * in_bounds * np.float32(weight)
        return (
            run_sums(char_scores, letters.offsets, np.float32)
            / _compute_norms(letters.lengths)
            + self.bias
        )


def compute_kernel(words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
    """Compute the word-by-landmark kernel matrix. Identical words with no repeated subsequences score 1."""
    word_ids, features, values = _entries(words)
    order = np.argsort(features)
    word_ids, features, values = word_ids[order], features[order], values[order]
    landmark_ids, landmark_features, landmark_values = _entries(landmarks)
    starts, ends = (
        np.searchsorted(features, landmark_features, side) for side in ("left", "right")
    )
    kernel = np.zeros((len(words), len(landmarks)), np.float32)
    for i in range(len(landmarks)):
        mask = landmark_ids == i
        counts = ends[mask] - starts[mask]
        matches = concat_ranges(starts[mask], counts)
        kernel[:, i] = np.bincount(
            word_ids[matches],
            values[matches] * landmark_values[mask].repeat(counts),
            len(words),
        )
    return kernel


def _hash_subsequences(
    letters: Letters,
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pattern, yield the subsequence hash at every position, a within-word mask and the pattern weight."""
    num_chars = len(letters.points)
    remaining_chars = letters.room
    code_points = np.pad(letters.points, (0, max(LENGTHS) + MAX_SKIPPED))
    # Tabulation hashing: each code point maps to a random value per position in the subsequence.
    hashes_by_position = [
        (
            splitmix64(code_points * max(LENGTHS) + position)
            >> np.uint64(64 - _TABLE_BITS)
        ).astype(np.int32)
        for position in range(max(LENGTHS))
    ]
    for offsets, weight in _PATTERNS:
        features = np.zeros(num_chars, np.int32)
        for hashes, offset in zip(hashes_by_position, offsets):
            features ^= hashes[offset : offset + num_chars]
        yield features, remaining_chars > offsets[-1], weight


def _compute_norms(lengths: np.ndarray) -> np.ndarray:
    squared_norms = sum(
        weight**2 * np.maximum(lengths - offsets[-1], 0)
        for offsets, weight in _PATTERNS
    )
    return np.sqrt(np.maximum(squared_norms, 1), dtype=np.float32)


def _entries(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the words' feature vectors in sparse COO format: (word index, feature, value) per subsequence."""
    letters = Letters.of(pa.array(words, pa.string()))
    word_ids = lengths_to_run_ids(letters.lengths).astype(np.int32)
    norms = _compute_norms(letters.lengths)
    parts = [
        (word_ids[in_bounds], features[in_bounds], weight / norms[word_ids[in_bounds]])
        for features, in_bounds, weight in _hash_subsequences(letters)
    ]
    return tuple(map(np.concatenate, zip(*parts)))


def _solve_newton(features: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Solve for `[*weights, bias]` using Newton's method with backtracking (Keerthi and DeCoste, 2005)."""
    labels, costs = np.sign(costs), np.abs(costs)

    def compute_slack(solution: np.ndarray) -> np.ndarray:
        return np.maximum(
            1 - labels * (features @ solution[:-1].astype(np.float32) + solution[-1]), 0
        )

    def compute_loss(solution: np.ndarray) -> float:
        return solution @ solution + costs @ compute_slack(solution) ** 2

    solution = np.zeros(features.shape[1] + 1)
    solution[-1] = -1
    while True:
        active = compute_slack(solution) > 0
        prev_loss = compute_loss(solution)
        scale = np.sqrt(costs[active], dtype=np.float32)
        design = (
            np.column_stack([features[active], np.ones_like(scale)]) * scale[:, None]
        )
        step = (
            np.linalg.solve(
                np.eye(len(solution)) + design.T @ design,
                design.T @ (scale * labels[active]),
            )
            - solution
        )
        while compute_loss(solution + step) > prev_loss:
            step /= 2
        solution = solution + step
        if compute_loss(solution) >= prev_loss * (1 - 1e-4):
            return solution

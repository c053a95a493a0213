"""Budget allocation across sources, first as exact fractions and then as integer counts."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_shares(
    budget: Fraction, weights: Sequence[Fraction], caps: Sequence[Fraction]
) -> list[Fraction]:
    """Allocate the budget by weight, redistributing any excess over a cap proportionally to the other sources."""
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    nonzero_indices = [i for i, weight in enumerate(weights) if weight]
    for i in sorted(nonzero_indices, key=lambda i: caps[i] / weights[i]):
        shares[i] = min(caps[i], budget * weights[i] / remaining_weight)
        budget = budget - shares[i]
        remaining_weight = remaining_weight - weights[i]
    return shares


def allocate_sainte_lague(
    budget: int, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[int]:
    """Allocate each unit to the source with the highest Sainte-Laguë quotient, `weight / (2 * allocated + 1)`.

    Ties go to the lower index, and sources with zero weight or at their cap are skipped. Quotients above a threshold
    that is guaranteed to be reached are allocated in bulk, leaving about one iteration per source unless caps bind.
    """
    total_weight = sum(weights)
    if not total_weight:
        return [0] * len(weights)
    scale = Fraction(max(budget - len(weights), 0)) / total_weight
    allocated = [
        min(math.floor(weight * scale + Fraction(1, 2)), cap)
        for weight, cap in zip(weights, caps)
    ]

    def make_heap_entry(i: int) -> tuple[Fraction, int]:
        return -Fraction(weights[i]) / (2 * allocated[i] + 1), i

    heap = sorted(
        make_heap_entry(i)
        for i, weight in enumerate(weights)
        if weight and allocated[i] < caps[i]
    )
    remaining = budget - sum(allocated)
    while remaining and heap:
        _, i = heapq.heappop(heap)
        allocated[i], remaining = allocated[i] + 1, remaining - 1
        if allocated[i] < caps[i]:
            heapq.heappush(heap, make_heap_entry(i))
    return allocated

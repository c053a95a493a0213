"""Set overlap operators, checked against Python's built-in sets."""

import itertools
import random
from fractions import Fraction

import pyarrow as pa
import pytest

from tests.support.results import to_sorted_tuples
from wayfold.operators.overlap import (
    find_overlapping_pairs,
    count_partners,
    with_shared_count,
)


@pytest.fixture(scope="module")
def sets():
    """Random sets with skewed item frequencies, plus duplicates, a superset of them all, and a disjoint set."""
    rng, items = random.Random(3), range(30)
    random_sets = [
        set(
            rng.choices(items, [1 / (1 + item) for item in items], k=rng.randint(1, 12))
        )
        for _ in range(80)
    ]
    return [*random_sets, *random_sets[:4], set(items), {99}]


@pytest.fixture
def members(any_session, sets):
    rows = [
        {"owner": owner, "item": item}
        for owner, items in enumerate(sets)
        for item in items
    ]
    return any_session.createDataFrame(pa.Table.from_pylist(rows))


@pytest.mark.parametrize(
    ("min_shared", "min_jaccard", "min_size"),
    [(3, Fraction(0), 1), (1, Fraction(1), 1), (1, Fraction(3, 10), 4)],
)
def test_finds_all_overlapping_pairs(members, sets, min_shared, min_jaccard, min_size):
    expected = [
        (left_id, right_id, len(a & b), len(a & b) / len(a | b))
        for (left_id, a), (right_id, b) in itertools.combinations(enumerate(sets), 2)
        if len(a & b) >= max(min_shared, min_jaccard * len(a | b))
        and min(len(a), len(b)) >= min_size
    ]
    pairs_df = find_overlapping_pairs(members, min_shared, min_jaccard, min_size)
    assert to_sorted_tuples(pairs_df, "one", "other", "shared", "jaccard") == expected


def test_counts_each_partner_once_regardless_of_overlap_size(members, sets):
    expected = [
        (owner, len(items), sum(bool(items & other) for other in sets) - 1)
        for owner, items in enumerate(sets)
    ]
    assert to_sorted_tuples(count_partners(members)) == expected


def test_counts_shared_items_for_given_pairs(any_session, members, sets):
    pairs_df = any_session.range(len(sets)).selectExpr("id AS one", "id + 1 AS other")
    expected = [
        (left_id, left_id + 1, len(a & b))
        for left_id, (a, b) in enumerate(zip(sets, [*sets[1:], set()]))
    ]
    assert to_sorted_tuples(with_shared_count(pairs_df, members, "shared")) == expected


def test_hot_item_does_not_cause_join_explosion(spark):
    """Enumerating all pairs of 300,000 owners would produce 45 billion rows."""
    num_owners = 300_000
    members_df = spark.range(num_owners).selectExpr(
        "id AS owner", "explode(array(-1, id DIV 2)) AS item"
    )
    assert find_overlapping_pairs(members_df, min_shared=2).count() == num_owners // 2
    assert to_sorted_tuples(
        count_partners(members_df).select("size", "partners").distinct()
    ) == [(2, num_owners - 1)]

"""Users with similar location footprints, such as companions or duplicate accounts."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from wayfold.functions.geo import is_located, map_cell
from wayfold.operators.overlap import find_overlapping_pairs
from wayfold.sources.raw import RawLayer


def similar_footprints(
    events: DataFrame,
    min_jaccard: Fraction = Fraction(3, 10),
    min_cells: int = 3,
    cells_per_degree: int = 100,
) -> DataFrame:
    """Return user pairs with at least `min_cells` map cells each and a Jaccard similarity of at least `min_jaccard`."""
    footprints = (
        events.filter("actor IS NOT NULL")
        .filter(is_located())
        .withColumns(map_cell(cells_per_degree))
        .selectExpr("actor", "shiftleft(CAST(cell_y AS BIGINT), 32) + cell_x AS cell")
        .distinct()
    )
    similar_pairs = find_overlapping_pairs(
        footprints, min_jaccard=min_jaccard, min_size=min_cells
    )
    return similar_pairs.selectExpr(
        "one AS user_left", "other AS user_right", "shared AS shared_cells", "jaccard"
    )


def approx_similar_footprints(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts that visit the same locations and may belong to partners or to the same person.

    Returns one row per pair whose map cells have a Jaccard similarity of at least 0.3. The candidate filter avoids
    an all-pairs comparison and has no false negatives.
    """
    return similar_footprints(RawLayer.in_folder(spark, folder).events())

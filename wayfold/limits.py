"""Size thresholds for a single task, row or broadcast, above which work is split.

Each limit is a Spark config setting. Exceeding it changes an operator's strategy but never its result, so the
values only trade splitting overhead against maximum task size. For approximate results, such as anchor
points, both strategies guarantee the same tolerance.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import DataFrame


class Limit(Enum):
    """Config keys under `spark.wayfold` and their defaults."""

    # Max rows per key that a window sorts in one task.
    WINDOW_ROWS = ("windowRows", 400_000)
    # Max rows per join key in one task, for lookups (one match per row) and for many-to-many joins.
    LOOKUP_ROWS = ("lookupRows", 100_000)
    PAIRING_ROWS = ("pairingRows", 1024)
    # Max rows per file within a date partition.
    FILE_ROWS = ("fileRows", 500_000)
    # Max channels and max distinct positions per user collected into one row.
    LISTED_ITEMS = ("listedItems", 256)
    LISTED_SPOTS = ("listedSpots", 10_000)
    # Max batch keys broadcast to filter a history table, and max 64-bit words in the fallback bitmap.
    BROADCAST_KEYS = ("broadcastKeys", 200_000)
    BITMAP_WORDS = ("bitmapWords", 4_000_000)
    # Max cities inlined in the query plan.
    LISTED_CITIES = ("listedCities", 1000)
    # Max sites broadcast for nearest-neighbour search, and max sites and points per search above that limit.
    BROADCAST_SITES = ("broadcastSites", 100_000)
    SEARCH_SITES = ("searchSites", 20_000)
    SEARCH_POINTS = ("searchPoints", 50_000)

    def __init__(self, short_name: str, default: int) -> None:
        self.setting = f"spark.wayfold.{short_name}"
        self.default = default

    def of(self, df: DataFrame) -> int:
        """Read this limit from the DataFrame's session config."""
        limit = int(df.sparkSession.conf.get(self.setting, str(self.default)))
        if limit < 1:
            raise ValueError(f"{self.setting} must be at least 1: {limit}")
        return limit

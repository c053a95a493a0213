"""Location-aware analytics for a social network's event log, on Apache Spark."""

__version__ = "0.1.0"

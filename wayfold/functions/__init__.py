"""Column expressions for geometry, time and event types, using only built-in Spark functions."""

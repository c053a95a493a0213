"""Incremental updates to the stored marts as deliveries arrive, without a full rebuild."""

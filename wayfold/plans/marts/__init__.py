"""The three marts and their daily refresh."""

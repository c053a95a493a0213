"""Reading the raw layer and writing tables."""

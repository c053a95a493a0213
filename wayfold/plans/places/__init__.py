"""Spatial analysis below city level: places, map cells, neighbours, encounters and clusters."""

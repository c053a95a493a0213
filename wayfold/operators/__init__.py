"""Reusable DataFrame transformations. None of them reads a data source or requires a Python worker."""

"""Ingestion of raw inputs into the data lake, and data quality reports."""

"""Structural analysis of the contact graph."""

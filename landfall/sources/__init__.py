"""Readers for the landing tables."""

from landfall.sources.tables import read_table

__all__ = ["read_table"]

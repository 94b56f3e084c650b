"""Readers for lake tables and landing objects."""

from lakeloom.sources.tables import read_table

__all__ = ["read_table"]

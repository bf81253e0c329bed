"""Readers: warehouse tables by name, and raw delimited text by layout."""

from cellpulse.sources.tables import read_table, TABLE_COLUMNS

__all__ = ["read_table", "TABLE_COLUMNS"]

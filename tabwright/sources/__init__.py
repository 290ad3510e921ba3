"""Readers for delivered tables and files."""

from tabwright.sources.tables import read_table

__all__ = ["read_table"]

"""Readers for the raw feeds, always with declared schemas."""

from tidemark.sources.tables import SCHEMAS, read_table, table_path
from tidemark.sources.streams import read_table_stream

__all__ = ["SCHEMAS", "read_table", "read_table_stream", "table_path"]

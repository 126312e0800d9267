"""Readers with declared schemas, and the sinks that publish curves, metrics and reports."""

from curvesmith.sources.tables import SCHEMAS, read_table, table_path
from curvesmith.sources.ingest import read_instrument_marks, read_quote_files

__all__ = ["SCHEMAS", "read_instrument_marks", "read_quote_files", "read_table", "table_path"]

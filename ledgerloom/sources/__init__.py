"""Readers for the application tables and the raw feeds, plus the table store."""

from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.sources.tables import Tables, read_table

__all__ = ["SCHEMAS", "Tables", "read_table"]

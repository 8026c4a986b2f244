"""Sources and sinks: raw-table readers, ingestion checks and the table store."""

from marketlift.sources.raw import (
    load_taxonomy_seed,
    read_raw_table,
    read_raw_tables,
    require_valid_raw_tables,
    validate_raw_tables,
)
from marketlift.sources.schemas import RAW_COLUMNS, RAW_TABLES, raw_schema
from marketlift.sources.store import TableStore, Workspace

__all__ = [
    "RAW_COLUMNS",
    "RAW_TABLES",
    "TableStore",
    "Workspace",
    "load_taxonomy_seed",
    "raw_schema",
    "read_raw_table",
    "read_raw_tables",
    "require_valid_raw_tables",
    "validate_raw_tables",
]

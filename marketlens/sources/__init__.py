"""Reading raw extracts and publishing results."""

from marketlens.sources.schemas import RAW_SCHEMAS, RAW_TABLES, SEED_SCHEMA
from marketlens.sources.tables import RawTables

__all__ = ["RAW_SCHEMAS", "RAW_TABLES", "SEED_SCHEMA", "RawTables"]

"""Where the raw tables come from: Parquet locations or a relational replica."""

from fleetcert.sources.schemas import SCHEMAS
from fleetcert.sources.tables import Tables, load_tables, scan_table, tables_from_frames

__all__ = ["SCHEMAS", "Tables", "load_tables", "scan_table", "tables_from_frames"]

"""Table sources (declared schemas, parquet loading) and the store for written tables."""

from stratum.sources.tables import SCHEMAS, read_table, table_path
from stratum.sources.store import TableStore, store_for

__all__ = ["SCHEMAS", "read_table", "table_path", "TableStore", "store_for"]

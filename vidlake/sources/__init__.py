"""Schemas, table readers and the commit-folder store for lake and warehouse."""

from vidlake.sources.schemas import ALL_SCHEMAS, WAREHOUSE_KEYS
from vidlake.sources.store import DuplicateKeyError, StoreLockedError, TableStore
from vidlake.sources.tables import TableSet, read_table, table_path

__all__ = [
    "ALL_SCHEMAS",
    "WAREHOUSE_KEYS",
    "DuplicateKeyError",
    "StoreLockedError",
    "TableSet",
    "TableStore",
    "read_table",
    "table_path",
]

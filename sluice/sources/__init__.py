"""Reading sources and writing state: warehouse Parquet, the versioned state store and JDBC."""

from .store import TableStore, append, delete_where, replace, upsert, upsert_rows
from .tables import Warehouse

__all__ = ["TableStore", "Warehouse", "append", "delete_where", "replace", "upsert", "upsert_rows"]

"""Reading the raw exports and writing warehouse tables."""

from ledgerline.sources.raw import RAW_SCHEMAS, RAW_TABLES, read_export, read_raw
from ledgerline.sources.storage import (
    create_layers,
    export_csv,
    replace_table,
    table_path,
    write_day_partitioned,
)

__all__ = [
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "read_export",
    "read_raw",
    "create_layers",
    "export_csv",
    "replace_table",
    "table_path",
    "write_day_partitioned",
]

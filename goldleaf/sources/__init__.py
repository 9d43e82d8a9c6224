"""Reading raw extracts and landed files; writing and publishing layer tables."""

from goldleaf.sources.csv_files import read_landed_files
from goldleaf.sources.raw import CatalogTables, RawTables, TableSet, read_raw
from goldleaf.sources.catalog import (
    audit_stamp,
    conform_schema,
    create_layers,
    full_refresh,
    publish_view,
    table_scan,
)

__all__ = [
    "CatalogTables",
    "TableSet",
    "RawTables",
    "audit_stamp",
    "conform_schema",
    "create_layers",
    "full_refresh",
    "publish_view",
    "read_landed_files",
    "read_raw",
    "table_scan",
]

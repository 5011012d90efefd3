"""Table schemas, scans and CSV exports."""

from aidstats.sources.tables import (
    TABLE_SCHEMAS,
    Tables,
    read_table,
    scan_csv,
    scan_filtered,
    scan_limited,
)
from aidstats.sources.sinks import write_csv_export

__all__ = [
    "TABLE_SCHEMAS", "Tables", "read_table", "scan_csv", "scan_filtered",
    "scan_limited", "write_csv_export",
]

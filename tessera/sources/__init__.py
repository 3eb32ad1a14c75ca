"""Reading and writing tables."""

from tessera.sources.files import concat_csv, scan_csv, scan_parquet, sink_csv, sink_parquet
from tessera.sources.tables import table

__all__ = ["concat_csv", "scan_csv", "scan_parquet", "sink_csv", "sink_parquet", "table"]

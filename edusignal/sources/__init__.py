"""Reading raw tables and writing the Silver and Gold layers."""

from edusignal.sources.layers import (
    GOLD_TABLES,
    SILVER_TABLES,
    csv_export,
    layer_path,
    replace_tables,
    write_table,
)
from edusignal.sources.raw import (
    DATASETS,
    RAW_COLUMNS,
    RAW_TABLES,
    dataset_name,
    raw_schema,
    read_raw,
    read_raw_csv,
)

__all__ = [
    "DATASETS",
    "GOLD_TABLES",
    "RAW_COLUMNS",
    "RAW_TABLES",
    "SILVER_TABLES",
    "csv_export",
    "dataset_name",
    "layer_path",
    "raw_schema",
    "read_raw",
    "read_raw_csv",
    "replace_tables",
    "write_table",
]

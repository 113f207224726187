"""Raw (Bronze) tables: three exports whose columns are all nullable text.

Columns are bound by name, never by position: extra columns are dropped and a
missing one raises before any job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

DATASETS = ("leads", "learning", "sales")

# Raw table name of each dataset.
RAW_TABLES = {
    "leads": "leads_raw",
    "learning": "learning_activity_raw",
    "sales": "sales_raw",
}

# Raw columns of each dataset, in output order.
RAW_COLUMNS = {
    "leads": (
        "student_code", "student_name", "mobile_phone", "school_name", "grade",
        "lead_created_at", "source_channel",
    ),
    "learning": (
        "student_code", "event_time", "event_name", "subject", "chapter",
        "duration_minutes", "platform",
    ),
    "sales": (
        "student_code", "order_id", "order_date", "product_name", "product_type",
        "amount", "payment_status",
    ),
}


def dataset_name(dataset: str) -> str:
    """Validate a dataset name (leads, learning or sales)."""
    if dataset not in RAW_TABLES:
        raise KeyError(f"unknown dataset {dataset!r}; expected one of {', '.join(DATASETS)}")
    return dataset


def raw_schema(dataset: str) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS[dataset_name(dataset)]])


def bind_columns(df: DataFrame, dataset: str) -> DataFrame:
    """Select the dataset's columns by name, as text; fail if one is missing."""
    wanted = RAW_COLUMNS[dataset_name(dataset)]
    missing = [c for c in wanted if c not in df.columns]
    if missing:
        raise ValueError(f"raw {dataset} input lacks column(s): {', '.join(missing)}")
    return df.select(*[F.col(c).cast("string").alias(c) for c in wanted])


def raw_path(root: str, dataset: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{RAW_TABLES[dataset_name(dataset)]}.{fmt}"


def read_raw(spark: SparkSession, root: str, dataset: str, fmt: str = "parquet",
             multi_line: bool = True) -> DataFrame:
    """Read a raw dataset stored under ``root`` as ``<raw table>.<fmt>``.

    ``multi_line`` is for CSV only, see ``read_raw_csv``.
    """
    if fmt == "parquet":
        return bind_columns(spark.read.parquet(raw_path(root, dataset, "parquet")), dataset)
    if fmt == "csv":
        return read_raw_csv(spark, raw_path(root, dataset, "csv"), dataset, multi_line)
    raise ValueError(f"unsupported raw format {fmt!r}; expected parquet or csv")


def read_raw_csv(
    spark: SparkSession, path: str, dataset: str, multi_line: bool = True
) -> DataFrame:
    """Read a header CSV export with every value as text, bound by header name.

    Quotes follow RFC 4180 (a doubled quote inside a quoted field). Leading and
    trailing white space is kept; an empty field reads as NULL. ``multi_line``
    allows line breaks inside quoted fields; turn it off for very large files
    without them, so Spark can split each file across tasks.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return bind_columns(df, dataset)

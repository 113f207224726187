"""Layer refresh jobs: raw -> Silver -> Gold, each write reporting rows written.

All inputs are checked before the first table is replaced. While Silver tables are being
replaced, a small record names them; Gold refuses to read them until a finished run has
cleared it, so it never mixes tables of two runs. A refresh that stopped is simply run again.

Rows written are counted during the write itself, so no table is read twice. Layer roots
default to a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from edusignal.plans.gold import build_student_360
from edusignal.plans.quality import quarantine_rows
from edusignal.plans.silver import (
    LEADS_COLUMNS,
    LEARNING_COLUMNS,
    SALES_COLUMNS,
    clean_leads,
    clean_learning_rows,
    clean_sales,
)
from edusignal.session import fresh_folder, use_utc
from edusignal.sources.layers import (
    GOLD_TABLES,
    SILVER_TABLES,
    any_path,
    csv_export,
    layer_path,
    read_lines,
    write_lines,
    write_table,
)
from edusignal.sources.raw import DATASETS, dataset_name, raw_schema, read_raw

OUTPUT_FORMATS = ("parquet", "csv")
STAGES = ("silver", "gold", "all")
CLEANERS = {"leads": clean_leads, "learning": clean_learning_rows, "sales": clean_sales}
SILVER_COLUMNS = {"leads": LEADS_COLUMNS, "learning": LEARNING_COLUMNS, "sales": SALES_COLUMNS}


class Written(NamedTuple):
    """A Silver table or export as written; ``anchor`` is the latest event of learning."""

    dataset: str
    rows: int
    path: str
    anchor: Column | None = None


def _datasets(dataset: str) -> Sequence[str]:
    return DATASETS if dataset == "all" else (dataset_name(dataset),)


def _check_options(dataset: str, output_format: str) -> None:
    if dataset != "all":
        dataset_name(dataset)
    if output_format not in OUTPUT_FORMATS:
        raise ValueError(f"unknown output format {output_format!r}; expected parquet or csv")


def _report(spark: SparkSession, rows: list[tuple[str, int]], name: str = "dataset",
            value: str = "rows_written") -> DataFrame:
    schema = StructType([StructField(name, StringType(), False), StructField(value, LongType(), False)])
    return spark.createDataFrame(rows, schema)


def _being_replaced(layer_root: str) -> str:
    return f"{layer_root.rstrip('/')}/being_replaced"


def refresh_silver(spark: SparkSession, raw_root: str, layer_root: str, dataset: str = "all",
                   output_format: str = "parquet", export_root: str | None = None, raw_format: str = "parquet",
                   multi_line: bool = True) -> list[Written]:
    """Clean the selected raw datasets and replace their Silver tables or CSV exports.

    Unknown datasets or formats, and raw inputs missing a column, are rejected before
    anything is written.
    """
    use_utc(spark)
    _check_options(dataset, output_format)
    names = _datasets(dataset)
    plans = {d: CLEANERS[d](read_raw(spark, raw_root, d, raw_format, multi_line)) for d in names}
    if output_format == "csv":
        root = export_root or f"{layer_root.rstrip('/')}_csv"
        return [Written(d, *csv_export(plans[d], root, d)) for d in names]
    record = _being_replaced(layer_root)
    earlier = set(read_lines(spark, record))
    write_lines(spark, record, sorted(earlier | set(names)))
    out = []
    for d in names:
        path = layer_path(layer_root, "silver", d)
        latest = {"anchor": F.unix_micros(F.max("event_time"))} if d == "learning" else {}
        seen = write_table(plans[d], path, **latest)
        anchor = F.timestamp_micros(F.lit(seen["anchor"]).cast("bigint")) if latest else None
        out.append(Written(d, seen["rows"], path, anchor))
    write_lines(spark, record, sorted(earlier - set(names)))
    return out


def read_silver(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """A Silver table that this library or any other program wrote, bound by column name.

    A missing folder or column is an error, and so is a write that never finished; a folder
    without any file is an empty table.
    """
    try:
        table = spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "UNABLE_TO_INFER_SCHEMA" or any_path(spark, f"{path.rstrip('/')}/_temporary"):
            raise FileNotFoundError(f"no finished Parquet table under {path}") from e
        table = CLEANERS[dataset](spark.createDataFrame([], raw_schema(dataset)))
    missing = [c for c in SILVER_COLUMNS[dataset] if c not in table.columns]
    if missing:
        raise ValueError(f"Silver {dataset} under {path} lacks column(s): {', '.join(missing)}")
    return table.select(*SILVER_COLUMNS[dataset])


def refresh_gold(spark: SparkSession, layer_root: str, gold_root: str | None = None,
                 anchor: Column | None = None) -> tuple[int, str]:
    """Build student_360 from the Silver tables under ``layer_root`` and replace it, there or
    under a ``gold_root`` of its own. Returns the rows written and the table's path.

    ``anchor``, where known, is the latest event of Silver learning.
    """
    use_utc(spark)
    if unfinished := read_lines(spark, _being_replaced(layer_root)):
        raise RuntimeError(f"a refresh of Silver {', '.join(unfinished)} under {layer_root} has not finished; run it again")
    tables = {d: read_silver(spark, layer_path(layer_root, "silver", d), d) for d in DATASETS}
    gold = build_student_360(tables["leads"], tables["learning"], tables["sales"], anchor=anchor)
    path = layer_path(gold_root or layer_root, "gold", "student_360")
    return write_table(gold, path)["rows"], path


# ---------------------------------------------------------------- queries

def _silver_refresh_query(spark: SparkSession, raw_root: str, dataset: str, layer_root: str | None) -> DataFrame:
    root = layer_root or fresh_folder(spark, "layers")
    return spark.read.parquet(refresh_silver(spark, raw_root, root, dataset)[0].path)


def leads_silver_refresh(spark: SparkSession, raw_root: str, layer_root: str | None = None) -> DataFrame:
    """Refresh Silver leads from raw leads and return the written table."""
    return _silver_refresh_query(spark, raw_root, "leads", layer_root)


def learning_silver_refresh(spark: SparkSession, raw_root: str, layer_root: str | None = None) -> DataFrame:
    """Refresh Silver learning activity from raw events and return the written table."""
    return _silver_refresh_query(spark, raw_root, "learning", layer_root)


def sales_silver_refresh(spark: SparkSession, raw_root: str, layer_root: str | None = None) -> DataFrame:
    """Refresh Silver sales from raw payment rows and return the written table."""
    return _silver_refresh_query(spark, raw_root, "sales", layer_root)


def silver_layer_refresh(spark: SparkSession, raw_root: str, layer_root: str | None = None,
                         dataset: str = "all", output_format: str = "parquet") -> DataFrame:
    """Refresh one or all Silver tables (Parquet, or a CSV export); rows per dataset."""
    _check_options(dataset, output_format)
    root = layer_root or fresh_folder(spark, "layers")
    written = refresh_silver(spark, raw_root, root, dataset, output_format)
    return _report(spark, [(w.dataset, w.rows) for w in written])


def silver_csv_export(spark: SparkSession, raw_root: str, export_root: str | None = None) -> DataFrame:
    """Export the three Silver tables as header CSV (leads.csv, learning_activity.csv,
    sales.csv) under an export root separate from the Parquet tables."""
    root = export_root or fresh_folder(spark, "silver_csv")
    written = refresh_silver(spark, raw_root, root, "all", "csv", export_root=root)
    return _report(spark, [(w.dataset, w.rows) for w in written], value="rows_exported")


def student_360_gold_refresh(spark: SparkSession, raw_root: str, layer_root: str | None = None) -> DataFrame:
    """Refresh Silver, rebuild Gold student_360 from the written Silver tables and
    return the written Gold table."""
    root = layer_root or fresh_folder(spark, "layers")
    run_full_refresh(spark, raw_root, root)
    return spark.read.parquet(layer_path(root, "gold", "student_360"))


def run_full_refresh(spark: SparkSession, raw_root: str | None, layer_root: str, stage: str = "all",
                     raw_format: str = "parquet", multi_line: bool = True,
                     gold_root: str | None = None) -> list[tuple[str, int]]:
    """Silver for all three datasets, then Gold from the Silver tables just written.

    Gold goes under ``gold_root`` where one is given, else beside the Silver tables.
    """
    if stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; expected silver, gold or all")
    report: list[tuple[str, int]] = []
    anchor = None
    if stage in ("silver", "all"):
        written = refresh_silver(spark, raw_root, layer_root, raw_format=raw_format, multi_line=multi_line)
        report += [(SILVER_TABLES[w.dataset], w.rows) for w in written]
        anchor = next(w.anchor for w in written if w.dataset == "learning")
    if stage in ("gold", "all"):
        report.append((GOLD_TABLES["student_360"], refresh_gold(spark, layer_root, gold_root, anchor)[0]))
    return report


def full_refresh(spark: SparkSession, raw_root: str | None, layer_root: str | None = None, stage: str = "all",
                 raw_format: str = "parquet", multi_line: bool = True, gold_root: str | None = None) -> DataFrame:
    """Whole refresh; one row per written table (leads, learning_activity, sales,
    student_360) with rows written. Raw tables are Parquet or header CSV."""
    root = layer_root or fresh_folder(spark, "layers")
    report = run_full_refresh(spark, raw_root, root, stage, raw_format, multi_line, gold_root)
    return _report(spark, report, name="table_name")


def learning_quarantine(spark: SparkSession, raw_root: str, layer_root: str | None = None) -> DataFrame:
    """Write rejected raw learning events with their reason to a quarantine table and
    the kept ones to Silver learning; return the quarantine table."""
    use_utc(spark)
    root = layer_root or fresh_folder(spark, "layers")
    raw = read_raw(spark, raw_root, "learning")
    quarantine_path = f"{root.rstrip('/')}/quarantine/learning_activity"
    write_table(quarantine_rows(raw), quarantine_path)
    write_table(clean_learning_rows(raw), layer_path(root, "silver", "learning"))
    return spark.read.parquet(quarantine_path)

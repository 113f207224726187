"""Silver and Gold layer locations and writers.

A layer root holds one ordinary Parquet folder per table, which any program can read by its
path. Spark's overwrite mode replaces a table. A job whose results depend on the tables it
replaces stores all of them first and copies them over the tables afterwards
(``replace_tables``), so it can stop at any point and simply start again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Relative folder of each Silver dataset and of each Gold table.
SILVER_TABLES = {"leads": "leads", "learning": "learning_activity", "sales": "sales"}
GOLD_TABLES = {"student_360": "student_360"}

# File name of each Silver dataset in a CSV export.
CSV_EXPORT_NAMES = {"leads": "leads.csv", "learning": "learning_activity.csv", "sales": "sales.csv"}

def layer_path(root: str, layer: str, name: str) -> str:
    """Folder of a Silver dataset or Gold table under a layer root."""
    tables = {"silver": SILVER_TABLES, "gold": GOLD_TABLES}[layer]
    if name not in tables:
        raise KeyError(f"unknown {layer} table {name!r}")
    return f"{root.rstrip('/')}/{tables[name]}"


def any_path(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches a path pattern."""
    try:
        spark.read.text(pattern)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def read_lines(spark: SparkSession, path: str) -> list[str]:
    """The lines of a small record; none if it is missing."""
    return [r["value"] for r in spark.read.text(path).collect()] if any_path(spark, path) else []


def write_lines(spark: SparkSession, path: str, lines: Sequence[str]) -> None:
    record = spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1)
    record.write.mode("overwrite").text(path)


def write_table(df: DataFrame, path: str, **metrics: Column) -> dict:
    """Replace the table at ``path``; returns the rows written and further ``metrics``.

    They are observed during the write itself, so no row is read twice. ``df`` must not read
    from ``path``.
    """
    seen = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    counted = df.observe(seen, F.count(F.lit(1)).alias("rows"), *[c.alias(name) for name, c in metrics.items()])
    counted.write.mode("overwrite").parquet(path)
    return dict(seen.get)


def replace_tables(spark: SparkSession, work: str, build: Callable[[Callable[..., DataFrame]], None]) -> dict[str, dict]:
    """Replace several tables by results that may depend on any of them.

    ``build`` calls ``keep(path, df, **metrics)`` for every table; each result is stored under
    ``work`` and handed back as stored. Only when all are complete are they copied to their
    paths. A job that stopped before that has changed nothing; one that stopped later is
    finished by the next call with the same ``work``, before it builds anything new. Returns
    what ``write_table`` reports, by path.
    """
    record = f"{work}/complete"

    def copy_over() -> None:
        paths = read_lines(spark, record)
        for i, path in enumerate(paths):
            spark.read.parquet(f"{work}/{i}").write.mode("overwrite").parquet(path)
        write_lines(spark, record, [])
        # The copies aren't needed any more, and must not outlive rows erased later.
        for i in range(len(paths)):
            spark.createDataFrame([], "done boolean").write.mode("overwrite").parquet(f"{work}/{i}")

    copy_over()
    written: dict[str, dict] = {}

    def keep(path: str, df: DataFrame, **metrics: Column) -> DataFrame:
        stored = f"{work}/{len(written)}"
        written[path] = write_table(df, stored, **metrics)
        return spark.read.parquet(stored)

    build(keep)
    write_lines(spark, record, list(written))
    copy_over()
    return written


def csv_export(df: DataFrame, export_root: str, dataset: str, single_file: bool = False) -> tuple[int, str]:
    """Replace the header-CSV export of a Silver dataset under ``export_root``; returns the
    rows written and the export's path.

    The export is a folder of part files named after the dataset (``leads.csv``...),
    so it never collides with a Parquet table. ``single_file`` funnels the rows
    through one task; keep it for small tables.
    """
    path = f"{export_root.rstrip('/')}/{CSV_EXPORT_NAMES[dataset]}"
    seen = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    out = (df.coalesce(1) if single_file else df).observe(seen, F.count(F.lit(1)).alias("rows"))
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return seen.get["rows"], path

"""Erasing students who asked for deletion from every stored table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edusignal.functions import is_valid_student_code
from edusignal.plans.gold import build_student_360
from edusignal.session import use_utc
from edusignal.sources.layers import GOLD_TABLES, SILVER_TABLES, replace_tables
from edusignal.sources.raw import RAW_TABLES

LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
QUARANTINE = "quarantine/learning_activity"


def meant_student_code(code: str | Column) -> Column:
    """The student whom a badly typed code means: without white space of any kind, in upper case."""
    # Most codes are well typed, which is quicker to see than to mend.
    return F.when(is_valid_student_code(code), code if isinstance(code, Column) else F.col(code)).otherwise(
        F.translate(F.regexp_replace(code, r"(?U)\s", ""), LOWER, UPPER))


def erase_students(spark: SparkSession, root: str, raw_root: str, students: DataFrame) -> dict[str, int]:
    """Erase the rows of some students and rebuild Gold from what remains.

    ``students`` has their valid codes as ``student_code``. Rows go from the raw copies under
    ``raw_root`` and from the Silver and quarantine tables under ``root``, also those whose code
    is only badly typed. Tables are plain folders, so no older version remains. A job that
    stopped is finished by starting it again, and one that repeats changes nothing. Returns the
    rows erased from every table, named by its path below its root.
    """
    use_utc(spark)
    root, raw_root = root.rstrip("/"), raw_root.rstrip("/")
    gone = students.select(F.col("student_code").alias("_gone")).where("_gone is not null").distinct()
    paths = {f"{name}.parquet": f"{raw_root}/{name}.parquet" for name in RAW_TABLES.values()}
    paths |= {name: f"{root}/{name}" for name in [*SILVER_TABLES.values(), QUARANTINE]}
    gold_path = f"{root}/{GOLD_TABLES['student_360']}"

    before: dict[str, int] = {}

    def build(keep) -> None:
        kept = {}
        for name, path in paths.items():
            table = spark.read.parquet(path)
            rest = table.join(gone, meant_student_code(table["student_code"]) == F.col("_gone"), "left_anti")
            before[path] = table.count()
            kept[name] = keep(path, rest)
        before[gold_path] = spark.read.parquet(gold_path).count()
        keep(gold_path, build_student_360(*(kept[name] for name in SILVER_TABLES.values())))

    written = replace_tables(spark, f"{root}/erasing", build)
    names = {path: name for name, path in paths.items()} | {gold_path: GOLD_TABLES["student_360"]}
    return {names[path]: before[path] - seen["rows"] for path, seen in written.items()}

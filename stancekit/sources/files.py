"""Readers, writers and working copies.

Every write goes through Spark's committer, which leaves a ``_SUCCESS``
marker only when the whole job committed. Working copies and reports are
written to fresh version folders and count only with that marker, so a
half-written folder left by a lost job is ignored (never read, never deleted)
and a replaced report is simply an older version.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from stancekit.session import is_complete, list_files, work_dir


def read_json(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """JSON lines (optionally bzip2-compressed); a declared schema skips inference."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_csv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """CSV with a header row; every column is read as a string."""
    reader = spark.read.option("header", True)
    if columns:
        reader = reader.schema(StructType([StructField(c, StringType(), True) for c in columns]))
    return reader.csv(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "errorifexists") -> None:
    """Write unpartitioned (or ``partition_by``) Parquet; an existing ``path`` is an error unless a mode says otherwise."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def reader_for(path: str) -> str:
    """Pick the reader from the file extension: ``.bz2`` is JSON lines, ``.csv`` is CSV."""
    name = path.rstrip("/").rsplit("/", 1)[-1].lower()
    if name.endswith(".bz2"):
        return "json"
    if name.endswith(".csv"):
        return "csv"
    raise ValueError(f"unsupported input file type (expected .bz2 or .csv): {path}")


def complete_version(spark: SparkSession, path: str) -> str | None:
    """The newest committed version folder below ``path`` (``v-*`` with a ``_SUCCESS`` marker), if any."""
    done = None
    for p in list_files(spark, path):
        name = p.rstrip("/").rsplit("/", 1)[-1]
        if name.startswith("v-") and is_complete(spark, p):
            done = p
    return done


def new_version(path: str) -> str:
    """A fresh version folder below ``path``; names sort in creation order."""
    return f"{path.rstrip('/')}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def load_cached(spark: SparkSession, source: str, copy_path: str, schema: StructType | None = None,
                csv_columns: list[str] | None = None) -> DataFrame:
    """Read the Parquet working copy of ``source``, building it first when absent.

    A copy counts only when its job committed (``_SUCCESS``). Otherwise a new
    copy is written to a fresh version folder (a half-written earlier attempt
    is left untouched and ignored) and read back, so callers always get a plan
    over the copy, never over the raw file.
    """
    done = complete_version(spark, copy_path)
    if done is None:
        kind = reader_for(source)
        if kind == "json":
            df = read_json(spark, source, schema)
        else:
            df = read_csv(spark, source, csv_columns)
        done = new_version(copy_path)
        df.write.parquet(done)
    return spark.read.parquet(done)


def materialize(spark: SparkSession, build: Callable[[], DataFrame], path: str,
                partition_by: list[str] | None = None) -> DataFrame:
    """Compute a derived table only when no committed copy exists, then read it back.

    Reading back cuts the lineage: later stages start from the written files,
    so a lost executor costs at most a re-read, not a recomputation. Copies
    hold whole texts and term lists, which zstd packs smaller than the default.
    """
    done = complete_version(spark, path)
    if done is None:
        done = new_version(path)
        w = build().write.option("compression", "zstd")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(done)
    return spark.read.parquet(done)


def settled(table: DataFrame, name: str = "steps") -> DataFrame:
    """Write a step of a longer computation to the shared work folder and read it back, so later steps start there."""
    spark = table.sparkSession
    path = work_dir(spark, name, uuid.uuid4().hex)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


# Text comes back as written: outer spaces, quotes, line breaks, and empty apart from NULL.
REPORT_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
                  "escape": '"', "nullValue": "\\N"}


def write_report(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a small report as exactly one CSV part file with a header.

    The report is shuffled into one partition after its aggregation, so the
    aggregation itself keeps its parallelism.
    """
    df.repartition(1).write.mode(mode).options(**REPORT_OPTIONS).csv(path)


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a report back with declared column types (its newest version when versioned)."""
    return spark.read.schema(schema).options(multiLine=True, **REPORT_OPTIONS).csv(complete_version(spark, path) or path)


def report_part_files(spark: SparkSession, path: str) -> list[str]:
    folder = complete_version(spark, path) or path
    return [p for p in list_files(spark, folder) if p.rsplit("/", 1)[-1].startswith("part-")]


def materialize_report(spark: SparkSession, build: Callable[[], DataFrame], path: str,
                       schema: StructType | str) -> DataFrame:
    """Write a report only when no committed one exists; return it read back."""
    if complete_version(spark, path) is None:
        write_report(build(), new_version(path))
    return read_report(spark, path, schema)


def export_report(spark: SparkSession, df: DataFrame, path: str, schema: StructType | str) -> DataFrame:
    """Write a report as a new version that replaces earlier ones for readers; return it read back.

    Earlier versions stay in place and are simply no longer the newest, so a
    rerun replaces the report without deleting anything.
    """
    write_report(df, new_version(path))
    return read_report(spark, path, schema)


def report_location(spark: SparkSession, path: str) -> str:
    """The folder holding the current single CSV file of a report."""
    return complete_version(spark, path) or path

"""Ingest of the raw dumps into Parquet working copies.

The file extension picks the reader: ``.bz2`` is JSON lines (bzip2 is
splittable, so large dumps scan in parallel) and ``.csv`` is CSV with a header
and every column a string. Each copy counts only once its job committed; a
half-written attempt is ignored and a fresh copy is written, and later runs
read only the copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stancekit.sources.files import load_cached


def ingest_raw_inputs(spark: SparkSession, sources: dict[str, str], copies_dir: str,
                      schemas: dict[str, StructType] | None = None) -> DataFrame:
    """Load each named source into its working copy; one (table_name, rows) row per input.

    Row counts come from the Parquet footers of the copies, so a rerun reads
    no source data at all.
    """
    rows = []
    for name, src in sources.items():
        df = load_cached(spark, src, f"{copies_dir.rstrip('/')}/{name}", (schemas or {}).get(name))
        rows.append((name, df.count()))
    return spark.createDataFrame(rows, "table_name string, rows bigint")

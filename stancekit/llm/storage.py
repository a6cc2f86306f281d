"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from stancekit.session import work_dir


def new_folder(spark, name: str) -> str:
    """A path that no other run uses, below the shared checkpoint folder."""
    return work_dir(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage."""
    spark, path = table.sparkSession, new_folder(table.sparkSession, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)

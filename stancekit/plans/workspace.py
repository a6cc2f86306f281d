"""Where a job over a folder of tables keeps its working copies, model and reports.

Everything lives below the shared checkpoint folder, under a digest of the
input files and of the library's code, so reruns over the same inputs reuse
complete outputs while a changed input or a new release never reads a stale
copy.
"""

from __future__ import annotations

import hashlib
import pathlib
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from stancekit.session import folder_key, read_table, work_dir

INPUT_TABLES = ("comments", "submissions", "sentiment_labels", "comment_lines", "state_shapes")


@lru_cache(maxsize=1)
def code_digest() -> str:
    """Digest of this package's source, so a new release never reuses copies built by an older one."""
    root = pathlib.Path(__file__).resolve().parent.parent
    h = hashlib.sha1()
    for f in sorted(root.rglob("*.py")):
        h.update(f.relative_to(root).as_posix().encode())
        h.update(f.read_bytes())
    return h.hexdigest()[:10]


class Workspace:
    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        key = folder_key(spark, tables_dir, *INPUT_TABLES)
        self.root = work_dir(spark, f"inputs-{key}-code-{code_digest()}")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def model_path(self) -> str:
        return self.path("model")

    def reports_path(self, fraction: float) -> str:
        """Where the reports of a scored share of the corpus lie."""
        return self.path(f"reports-{fraction}")

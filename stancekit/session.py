"""Session-level helpers: the shared work folder, table loading and file checks.

Work that must survive executor loss or a restart (working copies, saved
models, reports, streaming checkpoints) is written below the folder named by
``spark.checkpoint.dir``. That folder is shared by the whole cluster; it is
read from the session and only chosen here when the session runs in local
mode without one.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

PACKAGE_DIR = "stancekit"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, choosing one only in local mode."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if base:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(base)
        return base.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    base = tempfile.mkdtemp(prefix="stancekit-checkpoints-")
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder for this library's outputs."""
    return "/".join([checkpoint_root(spark), PACKAGE_DIR, *parts])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds output whose job committed (a ``_SUCCESS`` marker)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_files(spark: SparkSession, path: str) -> list[str]:
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(hpath))


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """A short digest of input paths, sizes and modification times.

    Outputs derived from inputs are stored under this digest so that a
    different or changed input never reuses a stale working copy.
    """
    h = hashlib.sha1()
    for p in paths:
        hpath, fs = _fs(spark, p)
        h.update(p.encode())
        if fs.exists(hpath):
            st = fs.getFileStatus(hpath)
            if st.isDirectory():
                for s in fs.listStatus(hpath):
                    h.update(f"{s.getPath().getName()}:{s.getLen()}:{s.getModificationTime()}".encode())
            else:
                h.update(f"{st.getLen()}:{st.getModificationTime()}".encode())
    return h.hexdigest()[:16]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def folder_key(spark: SparkSession, folder: str, *names: str) -> str:
    """Digest naming the inputs of a job over a folder of tables."""
    return input_fingerprint(spark, *[table_path(folder, n) for n in names])



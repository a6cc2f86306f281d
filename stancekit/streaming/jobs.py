"""Structured Streaming versions of ingest, scoring, reports and version merging.

Every job reads files as they land in a folder, keeps its progress (and any
aggregation state) in a checkpoint folder, and writes through a sink that is
exactly-once across restarts:

* append-only results use the Parquet file sink, whose commit log lists the
  files of each batch, so a replayed batch never duplicates rows;
* updated aggregates and merged tables are written per batch id by
  ``foreachBatch``; a batch whose output already committed is skipped, so a
  replay after a restart changes nothing.

``run_available`` processes what has landed and stops (``availableNow``), so
the same job serves a continuous deployment and a catch-up run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stancekit.functions.filters import kept_by_text_filters
from stancekit.functions.scalar import epoch_day, epoch_hour
from stancekit.operators.corpus import attach_submissions
from stancekit.operators.versions import COMMENT_COLUMNS, latest_versions
from stancekit.session import is_complete, list_files
from stancekit.sources import lines as raw_lines
from stancekit.functions.text import with_terms


COMPACT_EVERY = 16


def stream_files(spark: SparkSession, landing: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A stream over Parquet files landing in ``landing``, read with a declared schema."""
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(landing)


def run_available(writer, available_now: bool = True):
    """Start a stream writer, process every file that has landed, then stop."""
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    q.awaitTermination()
    return q


def _append(df: DataFrame, out: str, checkpoint: str):
    w = df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint) \
        .outputMode("append")
    return run_available(w)


# ---------------------------------------------------------------- raw line ingest

def ingest_lines_stream(spark: SparkSession, landing: str, out_dir: str, schema: StructType,
                        max_files: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Continuously parse landing raw-line files into a typed table and a quarantine table.

    Two file-sink queries, each with its own checkpoint, give exactly-once
    appends to ``<out>/rows`` and ``<out>/quarantine``.
    """
    for name, fn in (("rows", raw_lines.typed_rows), ("quarantine", raw_lines.quarantine_rows)):
        parsed = raw_lines.parse_lines(stream_files(spark, landing, schema, max_files))
        _append(fn(parsed), f"{out_dir}/{name}", f"{out_dir}/_checkpoints/{name}")
    return spark.read.parquet(f"{out_dir}/rows"), spark.read.parquet(f"{out_dir}/quarantine")


# ---------------------------------------------------------------- scoring

def corpus_stream(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Corpus rules on a comment stream: text filters, then a join to the static thread table."""
    kept = comments.select("id", "body", "link_id", "created_utc", "author_flair_text", "score") \
        .filter(kept_by_text_filters(F.col("body")))
    joined = attach_submissions(kept, submissions)
    return joined.select("id", "body", "created_utc", "author_flair_text",
                         F.col("score").alias("comment_score"), "submission_id", "title", "submission_score")


def score_stream(spark: SparkSession, landing: str, schema: StructType, submissions: DataFrame, model,
                 out_dir: str, max_files: int | None = None) -> DataFrame:
    """Score comments as they land with a model loaded once; append flagged rows to ``<out>/scored``.

    The comments are dealt out anew before their texts are cleaned, so that a
    batch of few or large files keeps every core busy.
    """
    c = corpus_stream(stream_files(spark, landing, schema, max_files), submissions).repartition("id", "created_utc")
    scored = model.score_terms(with_terms(c, "body", "terms").drop("body"))
    cols = ["id", "created_utc", "author_flair_text", "comment_score", "submission_id", "title",
            "submission_score", "p_pos", "p_neg", "pos", "neg"]
    _append(scored.select(*cols), f"{out_dir}/scored", f"{out_dir}/_checkpoints/scored")
    return spark.read.parquet(f"{out_dir}/scored")


# ---------------------------------------------------------------- updated aggregates

def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:012d}-{uuid.uuid4().hex}"


def _committed_batches(spark: SparkSession, root: str) -> dict[int, str]:
    out = {}
    for p in list_files(spark, root):
        name = p.rstrip("/").rsplit("/", 1)[-1]
        if name.startswith("batch=") and is_complete(spark, p):
            out[int(name[6:18])] = p
    return out


def write_updates(df: DataFrame, root: str, batch_id: int, keys: list[str] | None = None) -> None:
    """Write one batch's updated rows once; a replayed batch id is skipped.

    Every ``COMPACT_EVERY`` batches the newest row per key so far is folded
    into a snapshot, so reading the current table never scans more than one
    snapshot and the batches after it.
    """
    spark = df.sparkSession
    if batch_id not in _committed_batches(spark, root):
        df.write.parquet(_batch_dir(root, batch_id))
    if keys and batch_id % COMPACT_EVERY == COMPACT_EVERY - 1 \
            and batch_id not in _committed_batches(spark, f"{root}/snapshots"):
        cur = _newest_rows(spark, root, keys, upto=batch_id)
        if cur is not None:
            cur.write.parquet(_batch_dir(f"{root}/snapshots", batch_id))


def _newest_rows(spark: SparkSession, root: str, keys: list[str], upto: int | None = None) -> DataFrame | None:
    snaps = {b: p for b, p in _committed_batches(spark, f"{root}/snapshots").items() if upto is None or b <= upto}
    base = max(snaps) if snaps else -1
    batches = {b: p for b, p in _committed_batches(spark, root).items() if b > base and (upto is None or b <= upto)}
    parts = []
    if snaps:
        parts.append(spark.read.parquet(snaps[base]).withColumn("__batch", F.lit(base).cast("bigint")))
    if batches:
        rows = spark.read.option("basePath", root).parquet(*batches.values())
        parts.append(rows.withColumn("__batch", F.substring("batch", 1, 12).cast("bigint")).drop("batch"))
    if not parts:
        return None
    allr = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    cols = [c for c in allr.columns if c not in keys and c != "__batch"]
    picked = allr.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("__batch")).alias("__r"))
    return picked.select(*keys, *[F.col("__r." + c).alias(c) for c in cols])


def latest_updates(spark: SparkSession, root: str, keys: list[str], schema: str) -> DataFrame:
    """The newest emitted row per key: the latest snapshot plus the batches after it, in one scan."""
    cur = _newest_rows(spark, root, keys)
    return spark.createDataFrame([], schema) if cur is None else cur


def aggregate_stream(spark: SparkSession, flagged: DataFrame, keys: list, out_dir: str) -> None:
    """Running row, positive and negative counts per key, state kept in the checkpoint.

    No watermark: late rows count however late they arrive, so the state holds
    one small row per key for the whole span.
    """
    agg = flagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("pos").cast("bigint").alias("pos_rows"),
        F.sum("neg").cast("bigint").alias("neg_rows"))
    root = f"{out_dir}/updates"
    names = [k if isinstance(k, str) else agg.columns[i] for i, k in enumerate(keys)]
    w = agg.writeStream.outputMode("update").option("checkpointLocation", f"{out_dir}/_checkpoints/agg") \
        .foreachBatch(lambda df, bid: write_updates(df, root, bid, names))
    run_available(w)


def daily_rates_stream(spark: SparkSession, landing: str, schema: StructType, submissions: DataFrame,
                       score: Callable[[DataFrame], DataFrame], out_dir: str,
                       max_files: int | None = None) -> DataFrame:
    """Keep per-day sentiment rates current as comments stream in; returns the current report."""
    c = corpus_stream(stream_files(spark, landing, schema, max_files), submissions).drop("body")
    flagged = score(c).withColumn("date", epoch_day("created_utc"))
    aggregate_stream(spark, flagged, ["date"], out_dir)
    cur = latest_updates(spark, f"{out_dir}/updates", ["date"],
                         "date string, rows bigint, pos_rows bigint, neg_rows bigint")
    return cur.select("date", (F.col("pos_rows") / F.col("rows")).alias("Positive"),
                      (F.col("neg_rows") / F.col("rows")).alias("Negative"))


def thread_activity_stream(spark: SparkSession, landing: str, schema: StructType, submissions: DataFrame,
                           score: Callable[[DataFrame], DataFrame], out_dir: str,
                           max_files: int | None = None) -> DataFrame:
    """Live per-thread, per-hour comment and sentiment counts; returns the current table.

    Every row counts however late it arrives, so the state keeps one row per
    (thread, hour) of the whole span.
    """
    c = corpus_stream(stream_files(spark, landing, schema, max_files), submissions).drop("body")
    aggregate_stream(spark, score(c).withColumn("hour", epoch_hour("created_utc")), ["submission_id", "hour"], out_dir)
    cur = latest_updates(spark, f"{out_dir}/updates", ["submission_id", "hour"],
                         "submission_id string, hour timestamp, rows bigint, pos_rows bigint, neg_rows bigint")
    return cur.select("submission_id", "hour", F.col("rows").alias("comment_rows"), "pos_rows", "neg_rows")


# ---------------------------------------------------------------- latest versions



def _snapshots(spark: SparkSession, root: str) -> dict[int, str]:
    return _committed_batches(spark, f"{root}/snapshots")


def current_versions(spark: SparkSession, root: str, columns: list[str] = COMMENT_COLUMNS,
                     upto: int | None = None) -> DataFrame | None:
    """The keyed table: latest row per id over the newest snapshot and the deltas after it."""
    snaps = {b: p for b, p in _snapshots(spark, root).items() if upto is None or b <= upto}
    base = max(snaps) if snaps else -1
    deltas = [p for b, p in _committed_batches(spark, f"{root}/deltas").items()
              if b > base and (upto is None or b <= upto)]
    paths = ([snaps[base]] if snaps else []) + deltas
    if not paths:
        return None
    rows = spark.read.parquet(*paths).select(*columns)
    return latest_versions(rows, "id", "retrieved_at", columns)


def merge_versions_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Merge one batch into the keyed table by id; a row wins only with a later ``retrieved_at``.

    The batch writes only its own latest row per id, as a delta under its
    batch id (a replayed batch finds its delta committed and is skipped), so
    a batch costs time in proportion to its own size. Every
    ``COMPACT_EVERY`` batches the snapshot and deltas are folded into a new
    snapshot, which bounds the work of reading the table.
    """
    spark = batch.sparkSession
    if batch_id not in _committed_batches(spark, f"{root}/deltas"):
        delta = latest_versions(batch.select(*COMMENT_COLUMNS), "id", "retrieved_at", COMMENT_COLUMNS)
        delta.write.parquet(_batch_dir(f"{root}/deltas", batch_id))
    if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1 and batch_id not in _snapshots(spark, root):
        table = current_versions(spark, root, upto=batch_id)
        if table is not None:
            table.write.parquet(_batch_dir(f"{root}/snapshots", batch_id))


def latest_versions_stream(spark: SparkSession, landing: str, schema: StructType, out_dir: str,
                           max_files: int | None = None) -> DataFrame:
    """Maintain the latest version of every comment as crawled versions stream in."""
    root = f"{out_dir}/table"
    s = stream_files(spark, landing, schema, max_files)
    w = s.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoints/merge") \
        .foreachBatch(lambda df, bid: merge_versions_batch(df, bid, root))
    run_available(w)
    table = current_versions(spark, root)
    if table is None:
        return spark.createDataFrame([], schema).select(*COMMENT_COLUMNS)
    return table

"""Removes lines that many documents share, such as menus and boilerplate.

Lines are compared without outer white space and without regard to A-Z case.
Distinct lines are hashed to 128 bits and spread over shards. Each shard holds
a minimal perfect hash over its lines with two compact arrays beside it, a
fingerprint and a count of documents. Documents send the hashes of their
lines to the shards and get back those found often enough; line texts are
never joined. Probes are dealt by shard and by input batch, so a line that a
third of all documents hold does not burden one task.

NULL and empty texts are one empty line. Lines without any character other
than white space are never dropped. Repeated rows count as separate documents.
Rows with equal or NULL ids are handled together, with the same result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stancekit.llm import text as tx
from stancekit.llm.perfect_hash import PerfectHash
from stancekit.llm.storage import stored

MIN_DOCUMENTS = 10
SHARD_LINES = 250_000
PROBES_PER_GROUP = 1_000_000
MIN_PARTS = 8
SPACE = b" \t\n\v\f\r"
KEY = np.dtype([("low", "<u8"), ("high", "<u8")])
COUNT_LIMIT = np.iinfo(np.uint32).max


def line_hash(line: bytes) -> bytes:
    """16 bytes that stand for a line's key; empty for a line of white space."""
    key = line.strip(SPACE).lower()
    return xxhash.xxh3_128_digest(key) if key else b""


def _rows(column: pa.Array) -> list[bytes]:
    return pc.fill_null(column.cast(pa.large_string()), "").cast(pa.large_binary()).to_pylist()


def line_counts(docs: DataFrame) -> DataFrame:
    """Hash of each distinct line and the number of documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[bytes] = Counter()
            for text in _rows(batch.column(0)):
                seen.update({line_hash(line) for line in text.split(b"\n")} - {b""})
            keys = np.frombuffer(b"".join(seen), KEY)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys["low"].view(np.int64)), pa.array(keys["high"].view(np.int64)),
                 pa.array(list(seen.values()), pa.int64())], ["low", "high", "documents"])

    found = docs.select(tx.input_text(docs).alias("text")).mapInArrow(count, "low long, high long, documents long")
    return found.groupBy("low", "high").agg(F.sum("documents").alias("documents"))


def build_index(counts: DataFrame, shards: int) -> DataFrame:
    """One row per shard: perfect hash, fingerprints and document counts of its lines.

    ``parts`` is the number of groups that share the shard's probes, of which there is one per line and document.
    """

    def build(table: pa.Table) -> pa.Table:
        low, high = (table[c].to_numpy().view(np.uint64) for c in ("low", "high"))
        held = np.minimum(table["documents"].to_numpy(), COUNT_LIMIT).astype(np.uint32)
        # The perfect hash tells lines apart by half their hash; the rare ones that agree in it are listed beside it.
        first = np.unique(low, return_index=True)[1]
        other = np.setdiff1d(np.arange(len(low)), first)
        slots = PerfectHash.build(low[first])
        at = slots.index(low[first])
        prints, documents = np.empty(len(first), np.uint64), np.empty(len(first), np.uint32)
        prints[at], documents[at] = high[first], held[first]
        parts = max(MIN_PARTS, 1 + pc.sum(table["documents"]).as_py() // PROBES_PER_GROUP)
        return pa.table({"shard": table["shard"][:1], "parts": pa.array([parts], pa.int32()), "slots": [slots.to_bytes()],
                         "prints": [prints.tobytes()], "documents": [documents.tobytes()],
                         "others": [np.stack([low[other], high[other], held[other].astype(np.uint64)], axis=1).tobytes()]})

    shard = F.pmod(F.col("low"), F.lit(shards)).cast("int").alias("shard")
    return counts.select(shard, "low", "high", "documents").groupBy("shard").applyInArrow(
        build, "shard int, parts int, slots binary, prints binary, documents binary, others binary")


def frequent_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Per document id, the hashes of its lines that at least ``min_documents`` documents hold."""
    counts = stored(line_counts(docs), "line-counts")
    shards = 1 + counts.count() // SHARD_LINES
    index = stored(build_index(counts, shards), "line-index")
    # Four bytes per SHARD_LINES distinct lines; a line that all documents hold gives its own shard more parts.
    parts = np.full(shards, MIN_PARTS, np.int32)
    sizes = index.select("shard", "parts").toArrow()
    parts[sizes["shard"].to_numpy()] = sizes["parts"].to_numpy()
    shared_parts = docs.sparkSession.sparkContext.broadcast(parts)

    kind = docs.schema["doc_id"].dataType
    question = T.StructType([
        T.StructField("shard", T.IntegerType()), T.StructField("part", T.IntegerType()),
        T.StructField("doc_ids", T.ArrayType(kind)), T.StructField("sizes", T.BinaryType()),
        T.StructField("keys", T.BinaryType())])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per batch and shard: the documents that ask, how many keys each has, and the keys."""
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(batches):
            lines = [b"".join({line_hash(line) for line in text.split(b"\n")}) for text in _rows(batch.column(1))]
            keys = np.frombuffer(b"".join(lines), KEY)
            owner = np.repeat(np.arange(len(lines)), [len(k) // KEY.itemsize for k in lines])
            place = keys["low"].view(np.int64) % shards * len(lines) + owner
            order = np.argsort(place, kind="stable")
            asking, sizes = np.unique(place, return_counts=True)
            shard, first = np.unique(asking // max(1, len(lines)), return_index=True)
            bounds = np.append(first, len(asking))
            at = np.concatenate([[0], np.cumsum(sizes)])[bounds]
            keys, sizes = keys[order], sizes.astype(np.uint32)
            ids = batch.column(0).take(pa.array(asking % max(1, len(lines))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard, pa.int32()), pa.array((task + number) % shared_parts.value[shard], pa.int32()),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), ids),
                 pa.array([sizes[a:b].tobytes() for a, b in pairwise(bounds)], pa.binary()),
                 pa.array([keys[a:b].tobytes() for a, b in pairwise(at)], pa.binary())], question.names)

    def probe(asked: pa.Table, arrays: pa.Table) -> pa.Table:
        ids = pa.chunked_array([c.flatten() for c in asked["doc_ids"].chunks], asked["doc_ids"].type.value_type)
        if not len(ids) or not len(arrays):
            return pa.table({"doc_id": ids.slice(0, 0), "keys": pa.array([], pa.binary())})
        row = arrays.slice(0, 1).to_pylist()[0]
        slots = PerfectHash.from_bytes(row["slots"])
        prints, documents = np.frombuffer(row["prints"], np.uint64), np.frombuffer(row["documents"], np.uint32)
        keys = np.frombuffer(b"".join(asked["keys"].to_pylist()), KEY)
        at = slots.index(keys["low"])
        often = (at >= 0) & (prints[at] == keys["high"]) & (documents[at] >= min_documents)
        for low, high, held in np.frombuffer(row["others"], np.uint64).reshape(-1, 3):
            often |= (keys["low"] == low) & (keys["high"] == high) & (held >= min_documents)
        owner = np.repeat(np.arange(len(ids)), np.frombuffer(b"".join(asked["sizes"].to_pylist()), np.uint32))[often]
        rows, starts = np.unique(owner, return_index=True)
        found, bounds = keys[often], np.append(starts, len(owner))
        return pa.table({"doc_id": ids.take(pa.array(rows)),
                         "keys": pa.array([found[a:b].tobytes() for a, b in pairwise(bounds)], pa.binary())})

    found = T.StructType([T.StructField("doc_id", kind), T.StructField("keys", T.BinaryType())])
    asked = docs.select("doc_id", tx.input_text(docs).alias("text")).mapInArrow(ask, question)
    copies = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    hits = asked.groupBy("shard", "part").cogroup(copies.groupBy("shard", "part")).applyInArrow(probe, found)
    return hits.groupBy("doc_id").agg(F.collect_list("keys").alias("keys"))


RESULT = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_lines", T.LongType()),
                       T.StructField("n_dropped", T.LongType())])


@F.arrow_udf(RESULT)
def without_lines(text: pa.Array, keys: pa.Array) -> pa.Array:
    """Drop the lines whose hashes are listed; the others stay as they are."""
    texts, n_lines, n_dropped = [], [], []
    for body, groups in zip(_rows(text), keys.to_pylist()):
        lines = body.split(b"\n")
        if groups:
            packed = b"".join(groups)
            drop = {packed[i : i + 16] for i in range(0, len(packed), 16)}
            kept = [line for line in lines if line_hash(line) not in drop]
        else:
            kept = lines
        texts.append(b"\n".join(kept))
        n_lines.append(len(lines))
        n_dropped.append(len(lines) - len(kept))
    return pa.StructArray.from_arrays(
        [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
        ["text", "n_lines", "n_dropped"])


def drop_shared_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, counts: bool = True) -> DataFrame:
    """All documents, their texts without the lines that ``min_documents`` documents hold.

    ``text`` and, with ``counts``, ``n_lines`` (before dropping) and ``n_dropped`` replace input columns of those names.
    """
    id_name, keys_name = tx.unused_names(docs, "shared_in", "shared_keys")
    shared = frequent_lines(docs, min_documents).select(F.col("doc_id").alias(id_name), F.col("keys").alias(keys_name))
    joined = docs.join(shared, F.col("doc_id").eqNullSafe(F.col(id_name)), "left")
    made = tx.with_fields(joined, without_lines(tx.input_text(docs), F.col(keys_name)),
                          ["text", "n_lines", "n_dropped"] if counts else ["text"])
    return made.drop(id_name, keys_name)


def shared_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines, dropped lines and the digest of the text that is left."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))

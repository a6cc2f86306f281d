"""Writes tokenised documents as flat files of ids, with keyed access to each document.

Documents are dealt to shards by ranges of their id and written in ascending
order. A shard is a file of raw ids, back to back, that a training loader can
map into memory, and an index beside it: a minimal perfect hash from document
key to position, a fingerprint per position to tell unknown keys, and the
offsets. A lookup costs a few reads whatever the size. A manifest table lists
the shards; a task that fails leaves only files that no manifest names.

Files:
    <name>.ids  ids as little-endian unsigned integers, 16 bits if all ids fit, else 32
    <name>.idx  Arrow file, one row: key hash, fingerprints, order, document ids, offsets, id width

Ids must be integers. NULL ids come first and are found by position only; of
rows with the same id, the lookup gives the first. NULL and empty texts hold
the end token alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stancekit.llm import text as tx
from stancekit.llm.perfect_hash import PerfectHash
from stancekit.llm.storage import new_folder
from stancekit.llm.token_ids import token_ids, tokenizer_path

END = 2
MANIFEST = "name string, first_id long, documents long, tokens long"


def fingerprint(keys: np.ndarray) -> np.ndarray:
    """32 bits of a key that do not follow from its place in the index."""
    return (tx.mix(keys.view(np.uint64) ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(32)).astype(np.uint32)


class Shard:
    """One written shard: its documents in order, and lookups by document id."""

    def __init__(self, folder: str, name: str):
        store, path = fs.FileSystem.from_uri(folder)
        with store.open_input_file(f"{path}/{name}.idx") as f:
            row = pa.ipc.open_file(f).read_all().to_pylist()[0]
        self.slots = PerfectHash.from_bytes(row["slots"])
        self.prints, self.order = np.frombuffer(row["prints"], np.uint32), np.frombuffer(row["order"], np.int64)
        self.doc_ids, self.bounds = np.frombuffer(row["doc_ids"], np.int64), np.frombuffer(row["bounds"], np.int64)
        self.nulls, self.width = row["nulls"], row["width"]
        self.file = store.open_input_file(f"{path}/{name}.ids")

    def at(self, position: int) -> np.ndarray:
        """The ids of the document at a position of the shard."""
        start, end = (self.bounds[position : position + 2] * self.width).tolist()
        return np.frombuffer(self.file.read_at(end - start, start), f"<u{self.width}")

    def positions(self, doc_ids: np.ndarray) -> np.ndarray:
        """Where documents lie in the shard; -1 for ids it does not hold."""
        keys = doc_ids.astype(np.int64)
        slot = self.slots.index(keys.view(np.uint64))
        found = slot >= 0
        found[found] = self.prints[slot[found]] == fingerprint(keys[found])
        return np.where(found, self.order[np.where(found, slot, 0)] if len(self.order) else -1, -1)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end: int = END) -> DataFrame:
    """Write all documents below ``folder`` and return the manifest, one row per shard in ascending order."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, name = token_ids(tokenizer), uuid.uuid4().hex
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end + 1) <= 1 << 16 else 4
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        doc_ids, sizes, nulls = [], [], 0
        with store.open_output_stream(f"{path}/{name}.ids") as out:
            for batch in batches:
                nulls += batch.column(0).null_count
                doc_ids.append(batch.column(0).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
                for _, ids, bounds in encoder.encode(batch.column(1)):
                    out.write(np.insert(ids, bounds[1:], end).astype(f"<u{width}").tobytes())
                    sizes.append(np.diff(bounds) + 1)
        if not doc_ids:
            return
        keys, sizes = np.concatenate(doc_ids), np.concatenate(sizes)
        known, first = np.unique(keys[nulls:], return_index=True)
        slots = PerfectHash.build(known.view(np.uint64))
        at = slots.index(known.view(np.uint64))
        prints, order = np.empty(len(known), np.uint32), np.empty(len(known), np.int64)
        prints[at], order[at] = fingerprint(known), first + nulls
        bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        table = pa.table({"slots": [slots.to_bytes()], "prints": [prints.tobytes()], "order": [order.tobytes()],
                          "doc_ids": [keys.tobytes()], "bounds": [bounds.tobytes()], "nulls": [nulls], "width": [width]})
        with store.open_output_stream(f"{path}/{name}.idx") as f, pa.ipc.new_file(f, table.schema) as writer:
            writer.write_table(table)
        lowest = int(keys[nulls]) if nulls < len(keys) else None
        yield pa.RecordBatch.from_pydict(
            {"name": [name], "first_id": pa.array([None if nulls else lowest], pa.int64()),
             "documents": [len(keys)], "tokens": [int(bounds[-1])]})

    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), tx.input_text(docs).alias("text"))
    shards = keyed.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, MANIFEST)
    shards.write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest").orderBy(F.col("first_id").asc_nulls_first())


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a written folder: id, tokens before it, and its ids (little-endian, 32 bits each).

    Only the manifest, one row per shard, passes through Spark's driver.
    """
    listed = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").orderBy(F.col("first_id").asc_nulls_first()).collect()
    starts = np.concatenate([[0], np.cumsum([r["tokens"] for r in listed])]).astype(np.int64).tolist()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(folder, row["name"])
                where = shard.positions(shard.doc_ids)
                where[: shard.nulls] = np.arange(shard.nulls)
                repeats = np.flatnonzero(shard.doc_ids[1:] == shard.doc_ids[:-1]) + 1
                where[repeats] = repeats
                for lo in range(0, len(where), 1000):
                    part = where[lo : lo + 1000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(shard.doc_ids[part], mask=part < shard.nulls), pa.array(row["start"] + shard.bounds[part]),
                         pa.array([shard.at(p).astype("<u4").tobytes() for p in part.tolist()], pa.binary())],
                        ["doc_id", "start", "ids"])

    result = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()),
                           T.StructField("ids", T.BinaryType())])
    shards = spark.createDataFrame([(r["name"], s) for r, s in zip(listed, starts)], "name string, start long")
    return shards.repartition(max(1, len(listed)), "name").mapInArrow(read, result)


def token_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token files of all documents, reads them back and returns each document's span and checksum."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    written = new_folder(spark, "token-files")
    write_token_files(docs, written, tokenizer_path("byte_bpe_50k.json"))
    return read_token_files(spark, written).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))

"""Packs tokenised documents into training sequences of a fixed length.

Every task packs its own documents as they stream by. It keeps a fixed number
of sequences open, found through a bitset that has a bit for each amount of
free space. A piece goes to the open sequence that it fills best; when none
has room, a new one opens, and when too many are open, the fullest closes. No
data is shuffled, and a task's state does not grow with its input.

Documents longer than a sequence are cut into full pieces and a rest; others
stay whole. NULL and empty texts are the end token alone. Repeated rows and
NULL ids are packed like any other row. A task's last sequences stay partly
filled, so fuller sequences come from fewer, larger input splits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stancekit.llm import text as tx
from stancekit.llm.token_ids import token_ids, tokenizer_path

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 512
END = 0

PLACES = [("piece", T.IntegerType()), ("start", T.LongType()), ("length", T.LongType()), ("ids", T.BinaryType()),
          ("sequence_id", T.LongType()), ("offset", T.LongType())]


class OpenSequences:
    """The sequences that still take pieces, keyed by their free space."""

    def __init__(self, capacity: int, most: int, first: int):
        self.capacity, self.most, self.next, self.open = capacity, most, first, 0
        self.free_bits = 0
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_bits ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece of ``length`` tokens, and the piece's offset in it."""
        fitting = self.free_bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.next
            self.next += 1
        left = free - length
        if left:
            if self.open == self.most:
                fullest = (self.free_bits & -self.free_bits).bit_length() - 1
                if left <= fullest:
                    return sequence, self.capacity - free
                self._take(fullest)
            self.by_free[left].append(sequence)
            self.free_bits |= 1 << left
            self.open += 1
        return sequence, self.capacity - free


def pack_documents(docs: DataFrame, tokenizer: str, end: int = END, capacity: int = SEQUENCE_TOKENS,
                   open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """One row per piece: its document, token ids (little-endian, 32 bits each) and place in a sequence."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(capacity, open_sequences, TaskContext.get().partitionId() << 36)
        encoder = token_ids(tokenizer)
        for batch in batches:
            for lo, ids, bounds in encoder.encode(batch.column(1)):
                sizes = np.diff(bounds) + 1
                ids = np.insert(ids, bounds[1:], end).astype("<u4")
                base = np.cumsum(sizes) - sizes
                rows, out = [], []
                for row, (size, at) in enumerate(zip(sizes.tolist(), base.tolist())):
                    for piece, start in enumerate(range(0, size, capacity)):
                        length = min(capacity, size - start)
                        rows.append(lo + row)
                        out.append((piece, start, length, ids[at + start : at + start + length].tobytes(),
                                    *sequences.place(length)))
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, k) for c, k in zip(zip(*out), kinds))],
                    ["doc_id", *(n for n, _ in PLACES)])

    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(n, t) for n, t in PLACES)])
    return docs.select("doc_id", tx.input_text(docs).alias("text")).mapInArrow(pack, schema)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of every document: its span, the checksum of its ids and its place in a sequence."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = pack_documents(docs, tokenizer_path("word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")

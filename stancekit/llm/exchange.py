"""Compact rows for sending many small values per document to shards."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T

PACKED = T.StructType([
    T.StructField("shard", T.IntegerType()), T.StructField("doc_ids", T.BinaryType()),
    T.StructField("sizes", T.BinaryType()), T.StructField("values", T.BinaryType())])


def pack(doc_ids: np.ndarray, rows: np.ndarray, values: np.ndarray, shard: np.ndarray) -> pa.RecordBatch:
    """One row per shard with the values that ``rows`` (places in ``doc_ids``) send to it."""
    place = shard.astype(np.int64) * (len(doc_ids) + 1) + rows
    order = np.argsort(place, kind="stable")
    keys, sizes = np.unique(place[order], return_counts=True)
    shards, first = np.unique(keys // (len(doc_ids) + 1), return_index=True)
    ends = np.append(first[1:], len(keys))
    owner, at, values = doc_ids[keys % (len(doc_ids) + 1)], np.concatenate([[0], np.cumsum(sizes)]), values[order]
    sizes = sizes.astype(np.uint32)
    return pa.RecordBatch.from_arrays([
        pa.array(shards.astype(np.int32)),
        *(pa.array([make(a, b) for a, b in zip(first.tolist(), ends.tolist())], pa.binary()) for make in (
            lambda a, b: owner[a:b].tobytes(), lambda a, b: sizes[a:b].tobytes(), lambda a, b: values[at[a] : at[b]].tobytes()))],
        PACKED.names)


def unpack(table: pa.Table, kind: np.dtype) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, how many values each has, and all values of some packed rows."""
    ids, sizes, values = (np.frombuffer(b"".join(table[name].to_pylist()), k)
                          for name, k in (("doc_ids", np.int64), ("sizes", np.uint32), ("values", kind)))
    return ids, sizes.astype(np.int64), values

"""Removes long byte strings that occur earlier in the corpus, by refining suffix buckets.

Every string of ``LENGTH`` bytes that also starts earlier (in a document of
smaller id, or further up in the same one) is removed, on the input as it was.

Suffixes are sorted only as deep as needed. Their first buckets are runs of
``GRAM`` bytes. Any two equal strings share their run of smallest hash, so one
such anchor per string is enough to find candidates, and anchors found once in
the corpus end the search for their strings. For the rest, strings that a task
finds again in its own documents are settled there, so that a passage in very
many documents is sent once per task and not once per document. What is left
around an anchor meets in one task. There a bucket is split by the bucket identifiers found
further on in the text: identifiers of 25 bytes give those of 50, and these
those of 100. Positions that are alone in their bucket drop out early.

Ids must be distinct integers. Rows with a NULL id are neither compared nor
changed. NULL texts count as empty. What is left of a text is returned as
bytes, since a cut may fall inside a character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stancekit.llm import exchange
from stancekit.llm import text as tx
from stancekit.llm.storage import stored

LENGTH = 100
GRAM = 25
SHARD_BYTES = 64 << 20
BLOCK_BYTES = 4 << 20
PLACE = np.dtype([("anchor", "<u8"), ("start", "<i8"), ("count", "<i4")])


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For runs of string starts with the same anchor: the anchor's hash, first start, number and row."""
    n, span = len(data) - GRAM + 1, LENGTH - GRAM + 1
    starts = len(data) - LENGTH + 1
    if starts <= 0:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    prefix, at = tx.prefix_hashes(data), np.arange(n)
    grams = tx.span_hashes(prefix, at, at + GRAM)
    low = np.uint64((1 << n.bit_length()) - 1)
    least, width = (grams & ~low) | at.astype(np.uint64), 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:starts], least[span - width :][:starts])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = row[:starts] == row[LENGTH - 1 :]
    anchor = (least & low).astype(np.int64)
    first = whole.copy()
    first[1:] &= (anchor[1:] != anchor[:-1]) | ~whole[:-1] | (row[1:starts] != row[: starts - 1])
    begin = np.flatnonzero(first)
    count = np.add.reduceat(whole, begin, dtype=np.int64) if len(begin) else np.zeros(0, np.int64)
    return grams[anchor[begin]], begin, count, row[begin]


def repeated_anchors(docs: DataFrame, shards: int) -> DataFrame:
    """Per document id, the anchors that occur more than once in the corpus."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for lo, hi, data, offsets in tx.chunks(batch.column(1)):
                anchor, _, _, row = anchors(data, offsets)
                yield exchange.pack(ids[lo:hi], row, anchor, anchor % np.uint64(shards))

    def find(table: pa.Table) -> pa.Table:
        ids, sizes, keys = exchange.unpack(table, np.uint64)
        known, which, count = np.unique(keys, return_inverse=True, return_counts=True)
        often = count[which] > 1
        kept = np.add.reduceat(often, np.cumsum(sizes) - sizes, dtype=np.int64)
        parts = np.split(keys[often], np.cumsum(kept[kept > 0])[:-1])
        return pa.table({"doc_id": pa.array(ids[kept > 0]),
                         "anchors": pa.array([p.tobytes() for p in parts] if kept.any() else [], pa.binary())})

    return (docs.mapInArrow(send, exchange.PACKED).groupBy("shard").applyInArrow(find, "doc_id long, anchors binary")
            .groupBy("doc_id").agg(F.collect_list("anchors").alias("anchors")))


def refine(grams: np.ndarray, places: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Places whose string also starts at a place that comes before them.

    ``grams`` has the bucket identifier of the ``GRAM`` bytes at each position.
    ``before`` orders the places as in the corpus.
    """

    def identifiers(at: np.ndarray, width: int) -> np.ndarray:
        if width == GRAM:
            return grams[at]
        half = width // 2
        return tx.mix(identifiers(at, half) * np.uint64(3) + identifiers(at + half, half))

    left, width = np.arange(len(places)), GRAM
    while True:
        _, which, count = np.unique(identifiers(places[left], width), return_inverse=True, return_counts=True)
        shared = count[which] > 1
        left, which = left[shared], which[shared]
        if width == LENGTH or not len(left):
            break
        width *= 2
    order = np.lexsort((before[left], which))
    again = np.zeros(len(left), bool)
    again[1:] = which[order][1:] == which[order][:-1]
    return np.sort(left[order[again]])


def strings_of(begin: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of string starts: the run of each string and where it starts."""
    owner = np.repeat(np.arange(len(begin)), count)
    return owner, begin[owner] + np.arange(len(owner)) - (np.cumsum(count) - count)[owner]


def runs_of(owner: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First string and number of strings of each gapless run with one owner."""
    first = np.flatnonzero((np.diff(start, prepend=-2) != 1) | (np.diff(owner, prepend=-1) != 0))
    return first, np.diff(np.append(first, len(start)))


def first_of_each(data: np.ndarray, begin: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All strings of some runs, as their run and start, and whether each is the first of its kind."""
    owner, start = strings_of(begin, count)
    first = np.zeros(len(start), bool)
    first[np.unique(tx.span_hashes(tx.prefix_hashes(data), start, start + LENGTH), return_index=True)[1]] = True
    return owner, start, first


def grouped_runs(doc: np.ndarray, start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Distinct documents and the runs of each."""
    order = np.argsort(doc, kind="stable")
    runs = np.stack([start[order], count[order]], axis=1).astype("<i8")
    ids, first = np.unique(doc[order], return_index=True)
    return ids, [p.tobytes() for p in np.split(runs, first[1:])] if len(ids) else []


def repeated_starts(docs: DataFrame, found: DataFrame, shards: int) -> DataFrame:
    """Per document id, runs (first start, number) of strings that start earlier elsewhere."""
    schema = "shard int, doc_id long, places binary, around binary"

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, asked = batch.column(0).to_numpy(zero_copy_only=False), batch.column(2).to_pylist()
            for lo, hi, data, offsets in tx.chunks(batch.column(1)):
                anchor, begin, count, row = anchors(data, offsets)
                wanted = [np.frombuffer(b"".join(a), np.uint64) for a in asked[lo:hi]]
                keys = np.concatenate([tx.mix(w + np.uint64(i)) for i, w in enumerate(wanted)])
                hit = np.flatnonzero(np.isin(tx.mix(anchor + row.astype(np.uint64)), keys))
                hit = hit[np.lexsort((begin[hit], ids[lo:hi][row[hit]]))]
                anchor, begin, count, row = anchor[hit], begin[hit], count[hit], row[hit]

                owner, start, fresh = first_of_each(data, begin, count)
                again, size = runs_of(owner[~fresh], start[~fresh])
                at = row[owner[~fresh][again]]
                # Settled strings travel without text, under a negative shard.
                known, runs = grouped_runs(ids[lo:hi][at], start[~fresh][again] - offsets[at], size)
                yield pa.RecordBatch.from_arrays([
                    pa.array((-1 - known % shards).astype(np.int32)), pa.array(known, pa.int64()), pa.array(runs, pa.binary()),
                    pa.array([b""] * len(runs), pa.binary())], ["shard", "doc_id", "places", "around"])

                left, count = runs_of(owner[fresh], start[fresh])
                begin, owner = start[fresh][left], owner[fresh][left]
                anchor, row = anchor[owner], row[owner]
                shard = (anchor % np.uint64(shards)).astype(np.int64)
                order = np.lexsort((begin, row, shard))
                anchor, begin, count, row, shard = (x[order] for x in (anchor, begin, count, row, shard))
                place = np.zeros(len(anchor), PLACE)
                place["anchor"], place["start"], place["count"] = anchor, begin - offsets[row], count
                size = count + LENGTH - 1
                ends = np.concatenate([[0], np.cumsum(size)])
                around = data[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])]
                cut = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(shard, prepend=-1) != 0))
                stop = np.append(cut[1:], len(anchor))
                yield pa.RecordBatch.from_arrays([
                    pa.array(shard[cut].astype(np.int32)), pa.array(ids[lo:hi][row[cut]], pa.int64()),
                    pa.array([place[a:b].tobytes() for a, b in zip(cut, stop)], pa.binary()),
                    pa.array([around[ends[a] : ends[b]].tobytes() for a, b in zip(cut, stop)], pa.binary())],
                    ["shard", "doc_id", "places", "around"])

    def find(table: pa.Table) -> pa.Table:
        if table["shard"][0].as_py() < 0:
            return pa.table({"doc_id": table["doc_id"], "runs": table["places"]})
        packed = table["places"].to_pylist()
        place = np.frombuffer(b"".join(packed), PLACE)
        doc = np.repeat(table["doc_id"].to_numpy(), [len(p) // PLACE.itemsize for p in packed])
        data = np.frombuffer(b"".join(table["around"].to_pylist()), np.uint8)
        count = place["count"].astype(np.int64)
        size = count + LENGTH - 1
        base = np.cumsum(size) - size
        order = np.argsort(place["anchor"], kind="stable")
        # Work through the anchors in blocks of bounded size; equal strings have equal anchors.
        edges = np.append(np.flatnonzero(np.diff(place["anchor"][order].view(np.int64), prepend=-1) != 0), len(order))
        done = np.concatenate([[0], np.cumsum(size[order])])
        made, lo = [], 0
        while lo < len(order):
            hi = int(edges[np.searchsorted(edges, max(lo + 1, np.searchsorted(done, done[lo] + BLOCK_BYTES)))
                           if done[-1] - done[lo] > BLOCK_BYTES else -1])
            part = order[lo:hi]
            part = part[np.lexsort((place["start"][part], doc[part]))]
            ends = np.cumsum(size[part])
            text = data[np.repeat(base[part] - ends + size[part], size[part]) + np.arange(ends[-1])]
            prefix, at = tx.prefix_hashes(text), np.arange(len(text) - GRAM + 1)
            owner, position = strings_of(ends - size[part], count[part])
            again = refine(tx.span_hashes(prefix, at, at + GRAM), position, np.arange(len(position)))
            first, number = runs_of(owner[again], position[again])
            run, where = owner[again[first]], position[again[first]]
            made.append((doc[part[run]], place["start"][part[run]] + where - (ends - size[part])[run], number))
            lo = hi
        ids, runs = grouped_runs(*(np.concatenate(x) for x in zip(*made)))
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "runs": pa.array(runs, pa.binary())})

    return (docs.join(found, "doc_id").select("doc_id", "text", "anchors").mapInArrow(send, schema)
            .groupBy("shard").applyInArrow(find, "doc_id long, runs binary")
            .groupBy("doc_id").agg(F.collect_list("runs").alias("runs")))


RESULT = T.StructType([T.StructField("kept", T.BinaryType()), *(
    T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans"))])


@F.arrow_udf(RESULT)
def without_runs(text: pa.Array, runs: pa.Array) -> pa.Array:
    """Cut the strings that start in the given runs out of each text."""
    data, offsets = tx.buffers(text)
    kept, counts = [], []
    for i, groups in enumerate(runs.to_pylist()):
        body = data[offsets[i] : offsets[i + 1]]
        gone = np.zeros(len(body) + 1, np.int64)
        if groups:
            run = np.frombuffer(b"".join(groups), "<i8").reshape(-1, 2)
            np.add.at(gone, run[:, 0], 1)
            np.add.at(gone, run[:, 0] + run[:, 1] + LENGTH - 1, -1)
        gone = np.cumsum(gone[:-1]) > 0
        kept.append(body[~gone].tobytes())
        counts.append((len(body), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())))
    columns = zip(*counts) if counts else ([], [], [])
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in columns)], RESULT.names)


def drop_repeated_text(docs: DataFrame) -> DataFrame:
    """All documents with ``kept``, the bytes left, and counts of bytes, removed bytes and removed spans.

    The new columns replace input columns of the same names.
    """
    body = docs.select(F.col("doc_id").cast("long").alias("doc_id"), tx.input_text(docs).alias("text")).filter("doc_id IS NOT NULL")
    size = body.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 8 + size // SHARD_BYTES
    found = stored(repeated_anchors(body, shards), "anchors")
    id_name, runs_name = tx.unused_names(docs, "repeats_in", "repeat_runs")
    runs = stored(repeated_starts(body, found, 8 * shards), "repeats").select(
        F.col("doc_id").alias(id_name), F.col("runs").alias(runs_name))
    joined = docs.join(runs, F.col("doc_id") == F.col(id_name), "left")
    return tx.with_fields(joined, without_runs(tx.input_text(docs), F.col(runs_name)), RESULT.names).drop(id_name, runs_name)


def repeated_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much repeated text was cut out, and the digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_repeated_text(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Scores texts with a stupid-backoff language model of the corpus itself.

A word scores its share among the words that follow the word before it, or,
if the corpus holds that pair only once, ``BACKOFF`` times its share of all
words. A document's score is the sum of logarithms.

Count tables are partitioned by n-gram hash. The documents' n-grams are sent to
the partition that counts them and scored there. Pairs go first; what a pair
leaves open (the count of one of its words) goes on to the word table. N-grams
travel as short hashes in packed rows, one per block of documents and
partition; partial scores travel the same way to be summed per range of ids.
Words and pairs with a fixed share of the corpus, of which there can only be so
many, are looked up in a small table in every task, so a frequent n-gram does
not load one partition.

Words are runs of letters and digits; A-Z count as a-z. Ids must be integers;
rows with one id are scored as one document, rows with a NULL id are left out.
NULL and empty texts have no words and score 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stancekit.llm import exchange
from stancekit.llm import text as tx
from stancekit.llm.storage import stored

BACKOFF = 0.4
WORD_BITS = 39
COMMON_WORD = 1e-5      # at most 1 / share words can have this share of the corpus
COMMON_PAIR = 1e-4
SAMPLE_DOCUMENTS = 2000
SHARD_WORDS = 2_000_000
PAIR_GROUPS = 16        # groups in which the tasks' counts of frequent pairs are added up first
START = 1               # stands for the place before a text's first word

PAIR = np.dtype([("h", "<u4"), ("h_top", "u1"), ("w", "<u4"), ("w_top", "u1")])
WORD = np.dtype([("w", "<u4"), ("top", "u1")])
PARTIAL = np.dtype([("score", "<f8"), ("words", "<i8")])
SENT = T.StructType([*exchange.PACKED, T.StructField("sums", T.BinaryType())])


def word_pairs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word, the word before it, and each row's bounds."""
    words, bounds = tx.lower_words(data, offsets)
    words >>= np.uint64(64 - WORD_BITS)
    before = np.full(len(words), START, np.uint64)
    before[1:] = words[:-1]
    before[bounds[:-1][np.diff(bounds) > 0]] = START
    return words, before, bounds


def pair_key(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return tx.mix(before * np.uint64(0x9E3779B97F4A7C15) + words)


def look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Counts of keys in a sorted (keys, counts) table; 0 for others."""
    if not len(table[0]):
        return np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    return np.where(table[0][at] == keys, table[1][at], 0)


def frequent_pairs(docs: DataFrame, documents: int) -> np.ndarray:
    """Keys of pairs that seem common in a sample; the sample decides only which way a pair takes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in tx.chunks(batch.column(0)):
                words, before, _ = word_pairs(data, offsets)
                keys, n = np.unique(pair_key(before, words), return_counts=True)
                often = n >= max(2, COMMON_PAIR * len(words) / 4)
                yield pa.RecordBatch.from_arrays([pa.array(keys[often].view(np.int64)), pa.array(n[often].astype(np.int64)),
                                                  pa.array(np.full(often.sum(), len(words), np.int64))], ["key", "n", "words"])

    sample = docs.select("text").sample(min(1.0, SAMPLE_DOCUMENTS / max(documents, 1)), seed=3)
    found = sample.mapInArrow(count, "key long, n long, words long").groupBy("key").agg(
        (F.sum("n") / F.sum("words")).alias("share")).filter(F.col("share") >= COMMON_PAIR)
    rows = found.orderBy(F.desc("share"), "key").limit(int(1 / COMMON_PAIR)).collect()
    return np.sort(np.array([r["key"] for r in rows], np.int64).view(np.uint64))


def count_words(docs: DataFrame, pairs: np.ndarray, shards: int) -> DataFrame:
    """Word counts, one row per partition, and partial counts of the frequent pairs in partitions below 0."""
    schema = "shard int, keys binary, counts binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(pairs), np.int64)
        for batch in batches:
            for _, _, data, offsets in tx.chunks(batch.column(0), 4 * tx.CHUNK_BYTES):
                words, before, bounds = word_pairs(data, offsets)
                if len(pairs):
                    keys = pair_key(before, words)
                    at = np.minimum(np.searchsorted(pairs, keys), len(pairs) - 1)
                    totals += np.bincount(at[pairs[at] == keys], minlength=len(pairs))
                starts = np.full((np.diff(bounds) > 0).sum(), START, np.uint64)
                keys, n = np.unique(np.concatenate([words, starts]), return_counts=True)
                shard = (keys % np.uint64(shards)).astype(np.int64)
                for s in np.unique(shard).tolist():
                    here = shard == s
                    yield row(s, keys[here], n[here])
        yield row(-1 - TaskContext.get().partitionId() % PAIR_GROUPS, pairs, totals)

    def row(shard: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "keys": [keys.tobytes()],
                                           "counts": [counts.astype(np.int64).tobytes()]})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, shard = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
        for batch in batches:
            shard = batch["shard"][0].as_py()
            both = np.concatenate([keys, *(np.frombuffer(k, np.uint64) for k in batch["keys"].to_pylist())])
            n = np.concatenate([counts, *(np.frombuffer(c, np.int64) for c in batch["counts"].to_pylist())])
            keys, which = np.unique(both, return_inverse=True)
            counts = np.bincount(which, n, len(keys)).astype(np.int64)
        yield row(shard, keys, counts)

    return docs.select("text").mapInArrow(count, schema).groupBy("shard").applyInArrow(add_up, schema)


def common_words(counts: DataFrame) -> tuple[int, tuple[np.ndarray, np.ndarray]]:
    """Number of words in the corpus, and the table of those with a share of at least ``COMMON_WORD``."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [
                int(np.frombuffer(c, np.int64)[np.frombuffer(k, np.uint64) != START].sum())
                for k, c in zip(batch["keys"].to_pylist(), batch["counts"].to_pylist())]})

    words = counts.filter("shard >= 0")
    size = words.mapInArrow(total, "n long").agg(F.sum("n")).first()[0] or 0

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, c in zip(batch["keys"].to_pylist(), batch["counts"].to_pylist()):
                n = np.frombuffer(c, np.int64)
                often = n >= max(2, COMMON_WORD * size)
                yield pa.RecordBatch.from_pydict({"keys": [np.frombuffer(k, np.uint64)[often].tobytes()],
                                                  "counts": [n[often].tobytes()]})

    rows = words.mapInArrow(pick, "keys binary, counts binary").collect()
    keys = np.frombuffer(b"".join(r["keys"] for r in rows), np.uint64)
    order = np.argsort(keys)
    return size, (keys[order], np.frombuffer(b"".join(r["counts"] for r in rows), np.int64)[order])


def _sent(batch: pa.RecordBatch) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, pa.nulls(batch.num_rows, pa.binary())], SENT.names)


def _sums(shard: int, ids: np.ndarray, scores: np.ndarray, words: np.ndarray) -> pa.RecordBatch:
    """Finished parts of some documents' scores, with their number of words."""
    return pa.RecordBatch.from_pydict({
        "shard": pa.array([shard], pa.int32()), "doc_ids": [ids.astype(np.int64).tobytes()], "sizes": [b""], "values": [b""],
        "sums": [np.stack([scores, words], axis=1).astype("<f8").tobytes()]})


def _short(words: np.ndarray, kind: np.dtype, low: str, top: str, out: np.ndarray | None = None) -> np.ndarray:
    out = np.zeros(len(words), kind) if out is None else out
    out[low], out[top] = words & np.uint64(0xFFFFFFFF), words >> np.uint64(32)
    return out


def _long(values: np.ndarray, low: str, top: str) -> np.ndarray:
    return values[low].astype(np.uint64) | (values[top].astype(np.uint64) << np.uint64(32))


def score_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_score`` and ``mean_log_score`` for every distinct id."""
    body = docs.select(F.col("doc_id").cast("long").alias("doc_id"), tx.input_text(docs).alias("text")).filter("doc_id IS NOT NULL")
    size = body.agg(F.count("*").alias("documents"), F.sum(F.octet_length("text")).alias("bytes")).first()
    shards = 8 + (size["bytes"] or 0) // (6 * SHARD_WORDS)
    counts = stored(count_words(body, frequent_pairs(body, size["documents"]), shards), "word-counts")
    total, words_table = common_words(counts)
    known = counts.filter("shard < 0").collect()
    pairs_table = ((np.frombuffer(known[0]["keys"], np.uint64), sum(np.frombuffer(k["counts"], np.int64) for k in known))
                   if known else (np.zeros(0, np.uint64), np.zeros(0, np.int64)))
    shared = docs.sparkSession.sparkContext.broadcast((words_table, pairs_table))
    unseen = np.log(BACKOFF) - np.log(max(total, 1))

    def settle(rows, before, words, count, n_rows):
        """Scores as far as common words settle them, and the (row, word, sign) still to look up."""
        seen = count > 1
        wanted = np.where(seen, before, words)
        known_count = look_up(shared.value[0], wanted)
        sign = np.where(seen, -1.0, 1.0)
        score = np.where(seen, np.log(np.maximum(count, 1)), unseen) + sign * np.log(np.maximum(known_count, 1))
        open_ = known_count == 0
        value = _short(wanted[open_] | (seen[open_].astype(np.uint64) << np.uint64(WORD_BITS)), WORD, "w", "top")
        return np.bincount(rows, score, n_rows), rows[open_], value, (wanted[open_] % np.uint64(shards)).astype(np.int64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for lo, hi, data, offsets in tx.chunks(batch.column(1), 4 * tx.CHUNK_BYTES):
                words, before, bounds = word_pairs(data, offsets)
                rows, key = tx.rows_of(bounds), pair_key(before, words)
                count = look_up(shared.value[1], key)
                done = (count > 0) & (look_up(shared.value[0], before) > 0) & (look_up(shared.value[0], words) > 0)
                score, *_ = settle(rows[done], before[done], words[done], count[done], hi - lo)
                yield _sums(int(ids[lo]) % shards, ids[lo:hi], score, np.diff(bounds))
                left = ~done
                value = _short(before[left], PAIR, "h", "h_top")
                _short(words[left], PAIR, "w", "w_top", value)
                yield _sent(exchange.pack(ids[lo:hi], rows[left], value, key[left] % np.uint64(shards)))

    def score_pairs(table: pa.Table) -> pa.Table:
        plain = table.filter(pc.is_null(table["sums"]))
        ids, sizes, values = exchange.unpack(plain, PAIR)
        before, words = _long(values, "h", "h_top"), _long(values, "w", "w_top")
        _, which, count = np.unique(pair_key(before, words), return_inverse=True, return_counts=True)
        docs_here, row = np.unique(ids, return_inverse=True)
        score, rows, value, shard = settle(np.repeat(row, sizes), before, words, count[which], len(docs_here))
        out = [_sums(table["shard"][0].as_py(), docs_here, score, np.zeros(len(docs_here))),
               _sent(exchange.pack(docs_here, rows, value, shard))]
        passed = table.filter(pc.is_valid(table["sums"])).to_batches()
        return pa.Table.from_batches([b.cast(to) for b in [*out, *passed]], to)

    def score_words(asked: pa.Table, table: pa.Table) -> pa.Table:
        plain = asked.filter(pc.is_null(asked["sums"]))
        ids, sizes, values = exchange.unpack(plain, WORD)
        packed = _long(values, "w", "top")
        row = table.slice(0, 1).to_pylist()
        counted = ((np.frombuffer(row[0]["keys"], np.uint64), np.frombuffer(row[0]["counts"], np.int64)) if row
                   else (np.zeros(0, np.uint64), np.zeros(0, np.int64)))
        sign = np.where(packed >> np.uint64(WORD_BITS), -1.0, 1.0)
        logs = sign * np.log(np.maximum(look_up(counted, packed & np.uint64((1 << WORD_BITS) - 1)), 1))
        sums = asked.filter(pc.is_valid(asked["sums"]))
        ready = np.frombuffer(b"".join(sums["sums"].to_pylist()), "<f8").reshape(-1, 2)
        owners = np.concatenate([np.repeat(ids, sizes), np.frombuffer(b"".join(sums["doc_ids"].to_pylist()), np.int64)])
        docs_here, which = np.unique(owners, return_inverse=True)
        partial = np.zeros(len(docs_here), PARTIAL)
        partial["score"] = np.bincount(which, np.concatenate([logs, ready[:, 0]]), len(docs_here))
        partial["words"] = np.bincount(which[len(logs):], ready[:, 1], len(docs_here))
        ranges = tx.mix(docs_here.view(np.uint64)) % np.uint64(shards)
        return pa.Table.from_batches([exchange.pack(docs_here, np.arange(len(docs_here)), partial, ranges)])

    def add_documents(table: pa.Table) -> pa.Table:
        ids, _, partial = exchange.unpack(table, PARTIAL)
        docs_here, which = np.unique(ids, return_inverse=True)
        return pa.table({"doc_id": docs_here, "n_words": np.bincount(which, partial["words"]).astype(np.int64),
                         "log_score": np.bincount(which, partial["score"])})

    to = pa.schema([("shard", pa.int32()), *((n, pa.binary()) for n in SENT.names[1:])])
    asked = body.mapInArrow(send, SENT).groupBy("shard").applyInArrow(score_pairs, SENT)
    parts = asked.groupBy("shard").cogroup(counts.filter("shard >= 0").groupBy("shard")).applyInArrow(
        score_words, exchange.PACKED)
    return parts.groupBy("shard").applyInArrow(add_documents, "doc_id long, n_words long, log_score double").withColumn(
        "mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document against the whole corpus."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"))

"""Links the tokens that two tokenizers make of the same text.

Each tokenizer's tokens and the bytes they cover form a sparse 0/1 matrix. The
product of one with the other's transpose links tokens that overlap. Bytes
where tokens of both end together cut a text into groups, and the product of
both tokenizers' group matrices links every two tokens of a group. The matrices
are in compressed row form, and a product adds up the rows of its right side
that each row of its left side names.

Neither tokenizer has tokens that cross from a word to the space before the
next one, so a text is the sum of its words. Each worker aligns every distinct
word once and looks the others up. How many documents hold a linked pair is
counted over the whole corpus: a block of documents sends each of its pairs
once, and gets the totals back.

NULL and empty texts have no tokens, nor have texts that one of the tokenizers
does not give back byte for byte. Ids may repeat or be NULL; each row counts as
a document.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stancekit.llm import text as tx
from stancekit.llm.storage import stored
from stancekit.llm.token_ids import tokenizer_path

BLOCK_BYTES = 2 << 20
KNOWN_WORDS = 300_000
KNOWN_BYTES = 32 << 20
COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_overlaps"]


class Csr(NamedTuple):
    """A sparse matrix: row i has ``values`` in ``columns`` between ``starts`` i and i + 1."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def rows(self) -> np.ndarray:
        return tx.rows_of(self.starts)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``sizes`` of them, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def from_entries(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int) -> Csr:
    """A matrix from its entries in any order; entries of one place are added up."""
    width = int(columns.max(initial=0)) + 1
    place = rows.astype(np.int64) * width + columns
    order = np.argsort(place, kind="stable")
    place, values = place[order], values[order]
    first = np.flatnonzero(np.diff(place, prepend=-1))
    values = np.add.reduceat(values, first) if len(first) else values
    return Csr(np.searchsorted(place[first], np.arange(height + 1) * width), place[first] % width, values)


def multiply(left: Csr, right: Csr) -> Csr:
    """The matrix product, row by row: each entry of a left row adds a multiple of the right row that it names."""
    sizes = np.diff(right.starts)[left.columns]
    take = ranges(right.starts[left.columns], sizes)
    return from_entries(np.repeat(left.rows(), sizes), right.columns[take], np.repeat(left.values, sizes) * right.values[take],
                        len(left.starts) - 1)


def transpose(matrix: Csr, width: int) -> Csr:
    return from_entries(matrix.columns, matrix.rows(), matrix.values, width)


def byte_table() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable ones stand for themselves, others follow from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """The bytes of each token id."""

    def __init__(self, tokens: dict[int, bytes]):
        parts = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.length = np.array([len(p) for p in parts])
        self.start, self.body = np.cumsum(self.length) - self.length, np.frombuffer(b"".join(parts), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return self.body[ranges(self.start[ids], self.length[ids])]


class Tokens(NamedTuple):
    """The token ids of many words: where each word's begin, and the byte where each token ends."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def spelled_right(tokens: Tokens, vocabulary: Vocabulary, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether each word's tokens give back its bytes."""
    right = np.diff(np.append(0, tokens.ends)[tokens.starts]) == np.diff(starts)
    same = vocabulary.spell(tokens.ids[right[tx.rows_of(tokens.starts)]]) == text[np.repeat(right, np.diff(starts))]
    at = np.cumsum(np.append(0, np.diff(starts)[right]))
    right[right] = tx.totals((~same).astype(np.int64), at) == 0
    return right


# The decimal digits of every number below 100,000, each followed by room for a sign.
NUMBERS = np.array([b"%d" % i for i in range(100_000)], "S6").view(np.uint8).reshape(-1, 6)
DIGITS = (NUMBERS > 0).sum(axis=1)


def group_text(a: np.ndarray, group_a: np.ndarray, b: np.ndarray, group_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of ``a1,a2|b1;`` for all groups in order, and where each group begins (and the last ends)."""
    ids, side = np.concatenate([a, b]), np.concatenate([group_a * 2, group_b * 2 + 1])
    order = np.argsort(side, kind="stable")
    ids, side = ids[order], side[order]
    sign = np.where(np.diff(side, append=-1) == 0, ord(","), np.where(side % 2 == 0, ord("|"), ord(";")))
    cells, digits = NUMBERS[ids], DIGITS[ids]
    cells[np.arange(len(ids)), digits] = sign
    ends = np.append(0, np.cumsum(digits + 1))
    return cells[np.arange(6) <= digits[:, None]], ends[np.searchsorted(side, np.arange(0, side[-1] + 3 if len(side) else 1, 2))]


class Aligner:
    """Aligns words and keeps what it found, for a byte-level BPE file (A) and a sentencepiece model (B)."""

    def __init__(self, path_a: str, path_b: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b, table = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b), byte_table()
        self.a.encode_special_tokens = True
        self.bytes_a = {i: bytes(table[c] for c in token) for token, i in self.a.get_vocab().items() if all(c in table for c in token)}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = {i: bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)}
        self.vocabularies = Vocabulary(self.bytes_a), Vocabulary(self.bytes_b)
        # Texts may be cut before a space only if no piece goes on from a word to the space after it.
        self.cuts = not any("▁" in p.lstrip("▁") for p in pieces)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.right = np.zeros(0, bool)
        self.counts = np.zeros((0, len(COUNTS)), np.int64)
        self.groups: list[bytes] = []
        self.place = np.zeros(0, np.int64)
        self.links = Csr(np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        self.size = 0

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the parts of each text that stand for themselves, without the one space before each."""
        begins = np.zeros(len(data) + 1, bool)
        if self.cuts and len(data) > 4:
            space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D)) | ((data >= 0x1C) & (data <= 0x1F))
            begins[1:-2] = (data[1:-1] == 0x20) & ~space[:-2]
            # Further white space has two or three bytes; the text is not cut behind any character that may be such.
            begins[2:-1] &= data[:-2] != 0xC2
            begins[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
            begins[offsets[1:] - 1] = False
        begins[offsets] = False
        inner, firsts = np.flatnonzero(begins), offsets[:-1][np.diff(offsets) > 0]
        starts = np.sort(np.concatenate([inner + 1, firsts]))
        ends = np.sort(np.concatenate([inner, offsets[1:][np.diff(offsets) > 0]]))
        return starts, ends

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Align words that are new to this worker; each stands behind a space."""
        whole = [" " + w for w in words]
        text = np.frombuffer("".join(whole).encode(), np.uint8)
        starts = np.cumsum([0, *(len(w.encode()) for w in whole)])
        encoded = [e.ids for e in self.a.encode_batch_fast(whole, add_special_tokens=False)], self.b.encode(words, num_threads=1)
        sides = []
        for ids, vocabulary in zip(encoded, self.vocabularies):
            at = np.cumsum([0, *map(len, ids)])
            flat = np.fromiter(chain.from_iterable(ids), np.int64, at[-1])
            sides.append(Tokens(flat, at, np.cumsum(vocabulary.length[flat])))
        right = np.logical_and(*(spelled_right(t, v, text, starts) for t, v in zip(sides, self.vocabularies)))
        sizes = np.diff(starts) * right
        for i, (tokens, vocabulary) in enumerate(zip(sides, self.vocabularies)):
            ids = tokens.ids[right[tx.rows_of(tokens.starts)]]
            sides[i] = Tokens(ids, np.cumsum(np.append(0, np.diff(tokens.starts) * right)), np.cumsum(vocabulary.length[ids]))
        a, b = sides

        n_bytes = int(sizes.sum())
        cover_a, cover_b = (Csr(np.append(0, t.ends), np.arange(n_bytes), np.ones(n_bytes, np.int64)) for t in sides)
        overlaps = multiply(cover_a, transpose(cover_b, n_bytes))

        both = np.zeros(n_bytes + 1, np.int64)
        for tokens in sides:
            both[tokens.ends] += 1
        ends = np.flatnonzero(both == 2)
        before = np.cumsum(both == 2) - (both == 2)
        group_a, group_b = before[a.ends], before[b.ends]
        # Equal tokens of a group share a row, so that long runs of one token stay small.
        rows, row = np.unique(group_a << 32 | a.ids, return_inverse=True)
        in_group = from_entries(row, group_a, np.ones(len(row), np.int64), len(rows))
        links = multiply(in_group, from_entries(group_b, b.ids, np.ones(len(b.ids), np.int64), len(ends)))
        groups = np.searchsorted(ends, np.cumsum(np.append(0, sizes)), side="right")
        of_word = links.starts[np.searchsorted(rows, groups << 32)]
        pairs = (rows[links.rows()] & 0xFFFFFFFF) << 32 | links.columns

        counts = np.stack([np.diff(a.starts), np.diff(b.starts), np.diff(groups), tx.totals(links.values, of_word),
                           np.diff(overlaps.starts[a.starts])], axis=1)
        body, at = group_text(a.ids, group_a, b.ids, group_b)
        body, at = body.tobytes(), at[groups].tolist()

        spot = np.searchsorted(self.known, hashes)
        self.place = np.insert(self.place, spot, len(self.groups) + np.arange(len(words)))
        self.known = np.insert(self.known, spot, hashes)
        self.groups += [body[i:j] for i, j in zip(at, at[1:])]
        self.right, self.counts = np.concatenate([self.right, right]), np.concatenate([self.counts, counts])
        self.links = Csr(np.concatenate([self.links.starts, self.links.starts[-1] + of_word[1:]]),
                         np.concatenate([self.links.columns, pairs]), np.concatenate([self.links.values, links.values]))
        self.size += len(body) + 16 * len(pairs)

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of the distinct words among those aligned so far, and which of them each word is."""
        if len(self.known) > KNOWN_WORDS or self.size > KNOWN_BYTES:
            self._forget()
        keys, first, which = np.unique(tx.span_hashes(tx.prefix_hashes(data), starts, ends), return_index=True, return_inverse=True)
        spot = np.searchsorted(self.known, keys)
        new = np.append(self.known, 0)[spot] != keys
        new[spot == len(self.known)] = True
        if new.any():
            body = data.tobytes()
            self.learn(keys[new], [body[i:j].decode() for i, j in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
        return self.place[np.searchsorted(self.known, keys)], which


@lru_cache(maxsize=1)
def aligner(path_a: str, path_b: str) -> Aligner:
    """The aligner of two tokenizer files, kept for the life of the worker."""
    return Aligner(path_a, path_b)


def align_texts(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Per document its token counts, groups and links; per block of documents the distinct pairs that they link.

    A document's ``places`` say which of its block's ``pairs`` it links, and ``times`` how often. A pair holds the id of
    the first tokenizer in its upper 32 bits. Rows of blocks have ``pairs`` and in how many ``documents`` each stands.
    """
    schema = T.StructType([
        T.StructField("block", T.LongType()), docs.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in COUNTS),
        T.StructField("groups_sha256", T.StringType()), T.StructField("places", T.BinaryType()), T.StructField("times", T.BinaryType()),
        T.StructField("pairs", T.ArrayType(T.LongType())), T.StructField("documents", T.ArrayType(T.LongType()))])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, block = aligner(path_a, path_b), TaskContext.get().partitionId() << 32
        for batch in batches:
            for lo, hi, data, offsets in tx.chunks(batch.column(1), BLOCK_BYTES):
                starts, ends = known.words(data, offsets)
                distinct, which = known.look_up(data, starts, ends)
                word, bounds = distinct[which], np.searchsorted(starts, offsets)
                bounds[-1] = len(starts)
                wrong = tx.totals((~known.right[word]).astype(np.int64), bounds) > 0
                counts = np.stack([np.where(wrong, 0, tx.totals(c, bounds)) for c in known.counts[word].T])
                names = [b"".join(map(known.groups.__getitem__, word[i:j].tolist()))[:-1] if j > i and not bad else None
                         for i, j, bad in zip(bounds.tolist(), bounds[1:].tolist(), wrong.tolist())]
                digests = ["" if n is None else hashlib.sha256(n).hexdigest() for n in names]

                sizes = np.diff(known.links.starts)[distinct]
                take = ranges(known.links.starts[distinct], sizes)
                pairs, place = np.unique(known.links.columns[take], return_inverse=True)
                row = tx.rows_of(bounds)
                which, row = which[~wrong[row]], row[~wrong[row]]
                again = ranges((np.cumsum(sizes) - sizes)[which], sizes[which])
                linked = from_entries(np.repeat(row, sizes[which]), place[again], known.links.values[take][again], hi - lo)
                at = linked.starts.tolist()
                parts = [[x[i:j].astype(np.int32).tobytes() for i, j in zip(at, at[1:])] for x in (linked.columns, linked.values)]
                none = pa.nulls(hi - lo, pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(hi - lo, block)), batch.column(0).slice(lo, hi - lo), *map(pa.array, counts),
                     pa.array(digests), pa.array(parts[0], pa.binary()), pa.array(parts[1], pa.binary()), none, none], schema.names)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.nulls(1, batch.column(0).type), *[pa.nulls(1, pa.int64())] * len(COUNTS),
                     pa.nulls(1, pa.string()), pa.nulls(1, pa.binary()), pa.nulls(1, pa.binary()),
                     *(pa.array([x.tolist()], pa.list_(pa.int64())) for x in (pairs, np.bincount(linked.columns, minlength=len(pairs))))],
                    schema.names)
                block += 1

    return docs.select("doc_id", tx.input_text(docs).alias("text")).mapInArrow(align, schema)


def token_links(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Per document: its links, with how many lead to the commonest partner of their first token, and their total count."""
    aligned = stored(align_texts(docs, path_a, path_b), "aligned")
    pairs = aligned.filter("pairs IS NOT NULL").select("block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "entry")) \
        .select("block", "place", "entry.*")
    counts = pairs.groupBy("pairs").agg(F.sum("documents").alias("count"))
    token = F.shiftright("pairs", 32)
    best = counts.groupBy(token.alias("token")).agg(F.max("count").alias("highest"))
    rated = counts.join(best, token == F.col("token")).select("pairs", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = pairs.join(rated, "pairs").select(F.col("block").alias("asked_by"), "place", "count", "best")
    rows = aligned.filter("pairs IS NULL").drop("pairs", "documents")
    schema = T.StructType([*(f for f in rows.schema if f.name not in ("block", "places", "times")),
                           T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])

    def add_up(documents: pa.Table, answers: pa.Table) -> pa.Table:
        count, best = (np.zeros(len(answers), np.int64) for _ in range(2))
        place = answers["place"].to_numpy()
        count[place], best[place] = answers["count"].to_numpy(), answers["best"].to_numpy()
        places, times = (np.frombuffer(b"".join(documents[c].to_pylist()), np.int32) for c in ("places", "times"))
        bounds = np.cumsum([0, *(len(x) // 4 for x in documents["places"].to_pylist())])
        sums = [tx.totals(times * x[places], bounds) for x in (best, count)]
        return pa.table([*(documents[f.name] for f in schema.fields[:-2]), *map(pa.array, sums)], schema.names)

    return rows.groupBy("block").cogroup(answers.groupBy("asked_by")).applyInArrow(add_up, schema)


def document_token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer match in each document."""
    return token_links(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path("byte_bpe_50k.json"),
                       tokenizer_path("piece_bpe_32k.model"))

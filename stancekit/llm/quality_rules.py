"""Rule-based quality filter, evaluated as a short-circuit cascade.

Each rule rejects documents on one cheap measure. How long a rule takes and
how much it rejects is measured on a small sample inside Spark tasks; the rules
then run in order of rejections per second, and a document that one rule
rejects is not shown to the next. The order changes only the cost: a document
is kept when no rule rejects it.

NULL and empty texts have no words and are rejected. Repeated rows are judged
alike. Extra columns pass through; a column named like a result is replaced.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stancekit.llm import text as tx

WINDOW_WORDS = 8
SAMPLE_ROWS = 1000
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"[#*$%&|<>]"[1:-1])] = True


@lru_cache(maxsize=1)
def letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """For every Unicode character, whether it is a letter and whether it is a capital."""
    chars = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    return np.strings.isalpha(chars), np.strings.isupper(chars)


def code_points(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The characters of two to four UTF-8 bytes that begin at some places."""
    lead = data[at].astype(np.int64)
    size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    char = lead & (0x7F >> size)
    for i in range(1, 4):
        more = size > i
        char[more] = char[more] << 6 | data[at[more] + i] & 0x3F
    return char


class Block:
    """The texts of some rows with the measures the rules ask for, each computed once."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets, self._made = data, offsets, {}

    def _once(self, name: str, make: Callable):
        if name not in self._made:
            self._made[name] = make()
        return self._made[name]

    @property
    def words(self):
        """Starts, ends and row bounds of the space-separated words."""
        def make():
            starts, ends = tx.spans(tx.NON_SPACE_BYTES[self.data], self.offsets)
            return starts, ends, tx.row_bounds(starts, self.offsets)
        return self._once("words", make)

    @property
    def prefix(self):
        return self._once("prefix", lambda: tx.prefix_hashes(self.data))

    def n_words(self) -> np.ndarray:
        return np.diff(self.words[2])

    def count_bytes(self, flags: np.ndarray) -> np.ndarray:
        return tx.totals(flags, self.offsets)

    def word_chars(self) -> np.ndarray:
        return self.count_bytes(tx.NON_SPACE_BYTES[self.data] & ((self.data & 0xC0) != 0x80))

    def n_symbols(self) -> np.ndarray:
        return self.count_bytes(SYMBOLS[self.data])

    def n_lines(self) -> np.ndarray:
        return self.count_bytes(self.data == 0x0A) + 1

    def n_dup_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of the row."""
        starts, ends, bounds = tx.lines(self.data, self.offsets)
        words = self.words[0]
        full = np.searchsorted(words, ends) > np.searchsorted(words, starts)
        rows = tx.rows_of(bounds)[full]
        keys = tx.mix(tx.span_hashes(self.prefix, starts[full], ends[full]) + rows.astype(np.uint64))
        later = np.ones(len(keys), np.int64)
        later[np.unique(keys, return_index=True)[1]] = 0
        return np.bincount(rows, later, len(self.offsets) - 1).astype(np.int64)

    def n_repeat_words(self) -> np.ndarray:
        """Words inside runs of eight words that occur twice or more in the row."""
        starts, ends, bounds = self.words
        grams, at = tx.shingles(tx.span_hashes(self.prefix, starts, ends), bounds, WINDOW_WORDS)
        if not len(grams):
            return np.zeros(len(bounds) - 1, np.int64)
        rows = tx.rows_of(at)
        keys = tx.mix(grams + rows.astype(np.uint64))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = np.zeros(len(keys), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        first = (np.arange(len(keys)) - at[rows] + bounds[rows])[twice]
        edges = np.zeros(len(starts) + 1, np.int64)
        np.add.at(edges, first, 1)
        np.add.at(edges, first + WINDOW_WORDS, -1)
        return tx.totals(np.cumsum(edges[:-1]) > 0, bounds)

    def upper_share(self) -> np.ndarray:
        """Share of capitals among the letters of all scripts."""
        letters, capitals = ((self.data | 0x20) >= 0x61) & ((self.data | 0x20) <= 0x7A), (self.data >= 0x41) & (self.data <= 0x5A)
        at = np.flatnonzero(self.data >= 0xC0)
        if len(at):
            chars = code_points(self.data, at)
            is_letter, is_capital = letter_tables()
            letters[at], capitals[at] = is_letter[chars], is_capital[chars]
        return self.count_bytes(capitals) / np.maximum(self.count_bytes(letters), 1)

    def rows(self, keep: np.ndarray) -> Block:
        """A block of only the flagged rows."""
        sizes = np.diff(self.offsets)
        return Block(self.data[np.repeat(keep, sizes)], np.concatenate([[0], np.cumsum(sizes[keep])]))


# Each rule flags the rows it rejects.
RULES: dict[str, Callable[[Block], np.ndarray]] = {
    "few_words": lambda b: b.n_words() < 20,
    "repeated_runs": lambda b: 100 * b.n_repeat_words() > 30 * b.n_words(),
    "symbols": lambda b: 100 * b.n_symbols() > 30 * b.n_words(),
    "repeated_lines": lambda b: 100 * b.n_dup_lines() > 50 * b.n_lines(),
    "shouting": lambda b: b.upper_share() > 0.5,
}


def rule_order(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second, measured on about ``sample_rows`` documents.

    An empty table gives the order in which the rules are written.
    """
    total = docs.select(F.lit(1)).count()
    if not total:
        return list(RULES)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, _, data, offsets in tx.chunks(batch.column(0)):
                for name, rule in RULES.items():
                    began = time.perf_counter()
                    rejected = int(rule(Block(data, offsets)).sum())
                    found.append((name, rejected, time.perf_counter() - began))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("rule", "rejected", "seconds"), x)) for x in found],
                schema=pa.schema([("rule", pa.string()), ("rejected", pa.int64()), ("seconds", pa.float64())]))

    sample = docs.select(tx.input_text(docs).alias("text")).sample(min(1.0, sample_rows / total), seed=7)
    seen = {r["rule"]: r["rejected"] / max(r["seconds"], 1e-9)
            for r in sample.mapInArrow(measure, "rule string, rejected long, seconds double")
            .groupBy("rule").agg(F.sum("rejected").alias("rejected"), F.sum("seconds").alias("seconds")).collect()}
    return sorted(RULES, key=lambda name: -seen.get(name, 0.0))


def first_rejection(order: list[str]):
    """A column function: the first rule of ``order`` that rejects a text, else NULL."""

    @F.arrow_udf(T.StringType())
    def judge(text: pa.Array) -> pa.Array:
        verdict = np.full(len(text), -1)
        for lo, hi, data, offsets in tx.chunks(text):
            block, alive = Block(data, offsets), np.arange(lo, hi)
            for i, name in enumerate(order):
                bad = RULES[name](block)
                verdict[alive[bad]] = i
                if bad.all():
                    break
                if bad.any():
                    block, alive = block.rows(~bad), alive[~bad]
        return pa.array([None if i < 0 else order[i] for i in verdict.tolist()], pa.string())

    return judge


@F.arrow_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def measures(text: pa.Array) -> pa.Array:
    """All measures of each text, without short-circuiting."""
    parts = [[np.zeros(0, np.int64)] for _ in MEASURES]
    for _, _, data, offsets in tx.chunks(text):
        block = Block(data, offsets)
        for part, name in zip(parts, MEASURES):
            part.append(getattr(block, name)())
    return pa.StructArray.from_arrays([pa.array(np.concatenate(p), pa.int64()) for p in parts], MEASURES)


def judge_documents(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """All documents with ``rejected_by``: the rule that rejected each, NULL for kept ones."""
    judge = first_rejection(rule_order(docs, sample_rows))
    return tx.with_fields(docs, F.struct(judge(tx.input_text(docs)).alias("rejected_by")), ["rejected_by"])


def keep_good_documents(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The documents that no rule rejects, with their columns unchanged."""
    judge = first_rejection(rule_order(docs, sample_rows))
    return docs.filter(judge(tx.input_text(docs)).isNull())


def quality_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the measures behind the rules and whether the document is kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    judged = judge_documents(docs.select("doc_id", "text"))
    counted = judged.select("doc_id", measures("text").alias("m"), "rejected_by").select("doc_id", "m.*", "rejected_by")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return counted.select("*", failed.alias("base_failed"), F.col("rejected_by").isNull().alias("kept")).select(
        "doc_id", *MEASURES, "base_failed", "kept", "rejected_by")

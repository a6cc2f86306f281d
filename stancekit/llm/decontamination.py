"""Finds passages of evaluation sets inside documents, also reworded ones.

A document holds an item when the longest common subsequence of words of the
item and some place in the document covers most of the item, or a smaller share
together with the item's answer, its last sentence. Places begin every
``STEP_WORDS`` words and are a little longer than the item.

Few places need that comparison. A match leaves out a limited number of an
item's words, so of any larger choice of its words some stand at the place.
For each stretch of text the choice falls on the words that are rarest there,
and only places that hold enough of them are compared. This skips no place that
could match, however often a passage or its words occur.

Items of under ``MIN_ITEM_WORDS`` words match word for word only, and those of
under ``MIN_PHRASE_WORDS``, which stand in much ordinary text, only a document
that holds nothing else.

The evaluation set is read in blocks of ``ITEM_BLOCK`` items, and one scan of
the documents searches ``BLOCKS_A_SCAN`` of them, so what a task holds is
bounded. NULL and empty texts match nothing. Repeated rows give repeated
results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from stancekit.llm import text as tx

ITEM_BLOCK = 500
BLOCKS_A_SCAN = 10
MIN_ITEM_WORDS = 8
MIN_PHRASE_WORDS = 4
STEP_WORDS = 8          # places begin every 8 words and are 16 words longer than the item
COPIED = 0.65           # share of an item's words, in order, that makes a copy
REWORDED = 0.6          # share that needs the answer as well
CHOSEN_SHARE = 0.1      # share of an item's words that a place must hold among the chosen rare ones
HELD_AT_ONCE = 1 << 21  # word places looked at in one step


def common_subsequence(pattern: dict[int, int], full: int, words: list[int]) -> int:
    """Length of the longest common subsequence, 64 and more positions at a time in one integer.

    ``pattern`` has, for each word, the bits of its places in the item.
    """
    row = full
    for word in words:
        match = row & pattern.get(word, 0)
        row = ((row + match) | (row - match)) & full
    return full.bit_count() - row.bit_count()


class Items:
    """A block of evaluation items as word numbers, with all that tasks need to search for them."""

    def __init__(self, rows: list[tuple]):
        texts = pa.array([text or "" for _, text in rows], pa.string())
        words, bounds = tx.lower_words(*tx.buffers(texts))
        last = [len(tx.lower_words(*tx.buffers(pa.array([re.split(r"(?<=[.!?])\s+", (t or "").strip())[-1]])))[0])
                for _, t in rows]
        keep = [i for i in range(len(rows)) if bounds[i + 1] - bounds[i] >= MIN_ITEM_WORDS]
        self.ids = [rows[i][0] for i in keep]
        self.short: dict[int, dict[int, list]] = {}
        for i in range(len(rows)):
            size = int(bounds[i + 1] - bounds[i])
            if 0 < size < MIN_ITEM_WORDS:
                key = int(tx.shingles(words[bounds[i] : bounds[i + 1]], np.array([0, size]), size)[0][0])
                self.short.setdefault(size, {}).setdefault(key, []).append(rows[i][0])
        self.vocabulary, numbers = np.unique(words, return_inverse=True)
        self.words = [numbers[bounds[i] : bounds[i + 1]].tolist() for i in keep]
        self.answers = [w[-last[i] :] if 0 < last[i] < len(w) else w for i, w in zip(keep, self.words)]
        self.places = [self._places(w) for w in self.words]
        self.answer_places = [self._places(w) for w in self.answers]
        self.member = np.zeros((len(keep), len(self.vocabulary) + 1), bool)
        for i, w in enumerate(self.words):
            self.member[i, w] = True
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        self.lengths = self.sizes + 2 * STEP_WORDS
        self.least = np.ceil(REWORDED * self.sizes - 1e-9).astype(np.int64)
        self.chosen = np.maximum(CHOSEN_SHARE * self.sizes, 1).astype(np.int64)
        self.all_words = np.concatenate([np.zeros(0, np.int64), *self.words]).astype(np.int64)
        self.all_items = np.repeat(np.arange(len(keep)), self.sizes)

    @staticmethod
    def _places(words: list[int]) -> dict[int, int]:
        places: dict[int, int] = {}
        for i, word in enumerate(words):
            places[word] = places.get(word, 0) | 1 << i
        return places

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Word numbers of a text; words of no item get the number after the last."""
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == words, at, len(self.vocabulary))

    def copies_of_short_items(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple]:
        """Yield (row, item id, first word) for every short item that a row holds word for word."""
        for size, items in self.short.items():
            keys = np.sort(np.array(list(items), np.uint64))
            runs, ends = tx.shingles(words, bounds, size)
            which = np.minimum(np.searchsorted(keys, runs), len(keys) - 1)
            at = np.flatnonzero(keys[which] == runs)
            row = np.searchsorted(ends, at, side="right") - 1
            if size < MIN_PHRASE_WORDS:
                alone = np.diff(bounds)[row] == size
                at, row = at[alone], row[alone]
            _, first = np.unique(row * len(keys) + which[at], return_index=True)
            for i in first.tolist():
                for item_id in items[int(runs[at[i]])]:
                    yield int(row[i]), item_id, int(at[i] - ends[row[i]])

    def places_to_compare(self, numbers: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (row, item, begin, end) arrays of all places with enough of an item's words, in any order, to match."""
        count = np.bincount(numbers, minlength=len(self.vocabulary) + 1)
        order = np.lexsort((count[self.all_words], self.all_items))
        rank = np.arange(len(order)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        rare = order[rank < np.repeat(self.sizes - self.least + self.chosen, self.sizes)]
        pairs = np.unique(self.all_words[rare] * len(self.ids) + self.all_items[rare])
        words, items = np.divmod(pairs, len(self.ids))
        group = np.cumsum(np.bincount(items, count[words], len(self.ids))) // HELD_AT_ONCE
        for part in np.unique(group):
            mine = group[items] == part
            row, item, begin = self._rich_places(numbers, bounds, words[mine], items[mine])
            end = np.minimum(begin + self.lengths[item], bounds[row + 1])
            cuts = np.flatnonzero(np.diff(np.cumsum(end - begin) // HELD_AT_ONCE)) + 1
            for some in np.split(np.arange(len(row)), cuts):
                if len(some):
                    size = end[some] - begin[some]
                    first = np.cumsum(size) - size
                    where = np.arange(size.sum()) + np.repeat(begin[some] - first, size)
                    held = np.add.reduceat(self.member[np.repeat(item[some], size), numbers[where]], first, dtype=np.int64)
                    some = some[held >= self.least[item[some]]]
                    yield row[some], item[some], begin[some], end[some]

    def _rich_places(self, numbers: np.ndarray, bounds: np.ndarray, words: np.ndarray, items: np.ndarray):
        """Row, item and begin of the places that hold enough of the given (word, item) pairs; ``words`` ascend."""
        first = np.searchsorted(words, np.arange(len(self.vocabulary) + 2))
        sizes = np.diff(first)
        at = np.flatnonzero(sizes[numbers] > 0)
        size = sizes[numbers[at]]
        item = items[np.arange(size.sum()) + np.repeat(first[numbers[at]] - np.cumsum(size) + size, size)]
        order = np.argsort(item.astype(np.int16), kind="stable")
        item, at = item[order], np.repeat(at, size)[order]
        row = np.searchsorted(bounds, at, side="right") - 1
        # A place is named by the first of its hits: it begins after the hit before and reaches the last one needed.
        last = np.arange(len(at)) + self.chosen[item] - 1
        same = np.append(False, (item[1:] == item[:-1]) & (row[1:] == row[:-1]))[: len(at)]
        low = np.maximum(bounds[row], np.where(same, np.append(0, at[:-1] + 1)[: len(at)], 0))
        hit = np.flatnonzero(last < len(at))
        last = last[hit]
        hit, last = (x[(item[last] == item[hit]) & (row[last] == row[hit])] for x in (hit, last))
        row, item = row[hit], item[hit]
        start = bounds[row]
        low = -(-(np.maximum(low[hit], at[last] - self.lengths[item] + 1) - start) // STEP_WORDS)
        many = np.maximum((at[hit] - start) // STEP_WORDS - low + 1, 0)
        step = np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)
        return np.repeat(row, many), np.repeat(item, many), np.repeat(start, many) + STEP_WORDS * step

    def check(self, item: int, words: list[int]) -> tuple[float, bool]:
        """Share of the item found in order, and whether its answer is there too."""
        size, answer = len(self.words[item]), self.answers[item]
        share = common_subsequence(self.places[item], (1 << size) - 1, words) / size
        if share < REWORDED or share >= COPIED:
            return share, share >= COPIED
        found = common_subsequence(self.answer_places[item], (1 << len(answer)) - 1, words)
        return share, found == len(answer)


def _search(docs: DataFrame, blocks: list[Items], item_type: T.DataType) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(blocks)
    item_kind = to_arrow_type(item_type)

    def search_block(block: Items, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple]:
        for row, item_id, begin in block.copies_of_short_items(words, bounds):
            yield row, item_id, 1.0, begin
        if not block.ids:
            return
        numbers = block.numbers(words)
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for places in block.places_to_compare(numbers, bounds):
            for row, item, begin, end in zip(*(x.tolist() for x in places)):
                share, match = block.check(item, numbers[begin:end].tolist())
                if match and share > best.get((row, item), (0.0, 0))[0]:
                    best[row, item] = (share, begin - int(bounds[row]))
        for (row, item), (share, begin) in sorted(best.items()):
            yield row, block.ids[item], share, begin

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for lo, _, data, offsets in tx.chunks(batch.column(1)):
                words, bounds = tx.lower_words(data, offsets)
                for block in shared.value if len(words) else ():
                    found += [(lo + row, *rest) for row, *rest in search_block(block, words, bounds)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([f[0] for f in found], pa.int64())), pa.array([f[1] for f in found], item_kind),
                 pa.array([f[2] for f in found], pa.float64()), pa.array([f[3] for f in found], pa.int64())],
                ["doc_id", "item_id", "share", "first_word"])

    return docs.select("doc_id", tx.input_text(docs).alias("text")).mapInArrow(search, T.StructType([
        docs.schema["doc_id"], T.StructField("item_id", item_type), T.StructField("share", T.DoubleType()),
        T.StructField("first_word", T.LongType())]))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and evaluation item found in it.

    Columns: ``doc_id``, ``item_id``, ``share`` of the item's words found in
    order, and ``first_word``, near which the passage starts.
    """
    kind = benchmark.schema["item_id"].dataType
    found = docs.sparkSession.createDataFrame([], T.StructType([
        docs.schema["doc_id"], T.StructField("item_id", kind), T.StructField("share", T.DoubleType()),
        T.StructField("first_word", T.LongType())]))
    rows = benchmark.select("item_id", tx.input_text(benchmark).alias("text")).toLocalIterator()
    blocks = (Items(block) for block in iter(lambda: [tuple(r) for r in islice(rows, ITEM_BLOCK)], []))
    for together in iter(lambda: list(islice(blocks, BLOCKS_A_SCAN)), []):
        found = found.unionByName(_search(docs, together, kind))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no evaluation item."""
    name, = tx.unused_names(docs, "leak_id")
    leaked = find_leaks(docs, benchmark).select(F.col("doc_id").alias(name)).distinct()
    return docs.join(leaked, F.col("doc_id").eqNullSafe(F.col(name)), "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every evaluation item found in every document."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))

"""Links documents whose sets of five-word shingles are alike, exactly.

Jaccard distance is a metric, so a text's distance to a pivot limits its
distance to every other text. But unrelated texts are at distance 1 from every
pivot, which tells nothing. The join therefore starts from regions in which
texts do have something in common, and pivots divide those:

1. Texts with equal sets count as one. A text can only have a partner when
   enough of its shingles stand in other texts; all others are settled.
2. Two alike texts share one of their rarest shingles and have similar sizes. A
   region holds the texts that share such a shingle and may meet in one class
   of sizes; larger texts are replicated to the classes of their possible
   partners.
3. The best connected text of each region is its first pivot. Texts within
   reach of it join its component, which closes most regions, however large.
4. A region that still holds several components is joined outright when it is
   small. A larger one gets several pivots: each text belongs to the cell of
   its nearest one and is replicated to the cells that a partner may belong to
   by the triangle inequality. The cells are regions of the next turn.

Nothing is dropped but what these bounds rule out. A text with fewer than five
words is one shingle. NULL, empty and blank texts have no shingles and no
links. Each row counts as a document, also where ids repeat; NULL ids never
name a component that has another id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stancekit.llm import exchange
from stancekit.llm import text as tx
from stancekit.llm.storage import stored
from stancekit.operators.components import connected_components

SHINGLE_WORDS = 5
PERCENT = 80
SHARD_SHINGLES = 1 << 23
SIZE_STEP = 1.05
PIVOTS = 8
SMALL_REGION = 2048

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct shingle, sorted by row."""
    starts, ends = tx.spans(tx.NON_SPACE_BYTES[data], offsets)
    words, bounds = tx.span_hashes(tx.prefix_hashes(LOWER[data]), starts, ends), tx.row_bounds(starts, offsets)
    grams, at = tx.shingles(words, bounds, SHINGLE_WORDS)
    short = np.flatnonzero((np.diff(at) == 0) & (np.diff(bounds) > 0))
    whole = tx.span_hashes(tx.prefix_hashes(words), bounds[short], bounds[short + 1]) if len(short) else grams[:0]
    row, grams = np.concatenate([tx.rows_of(at), short]), np.concatenate([grams, whole])
    # Hashes are salted with the row, so that equal shingles of two rows stay apart.
    first = np.unique(tx.mix(grams + tx.mix(row.astype(np.uint64))), return_index=True)[1]
    first = first[np.argsort(row[first].astype(np.uint16), kind="stable")]
    return row[first], grams[first]


def set_digests(row: np.ndarray, shingles: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each row's set, and two 64-bit digests that do not depend on the order of its shingles."""
    bounds = np.searchsorted(row, np.arange(rows + 1))
    out = np.zeros((rows, 2), np.uint64)
    for i, salt in enumerate((1, 0x9E3779B97F4A7C15)):
        running = np.append(np.uint64(0), np.cumsum(tx.mix(shingles ^ np.uint64(salt)), dtype=np.uint64))
        out[:, i] = running[bounds[1:]] - running[bounds[:-1]]
    return np.diff(bounds), out.view(np.int64)


def document_sets(docs: DataFrame) -> DataFrame:
    """Per row: the size of its set and the set's digests."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in tx.chunks(batch.column(1)):
                size, digests = set_digests(*shingle_sets(data, offsets), hi - lo)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), *map(pa.array, (size, *digests.T))],
                                                 ["doc_id", "size", "digest", "digest2"])

    return docs.mapInArrow(measure, T.StructType([docs.schema["doc_id"], *(
        T.StructField(c, T.LongType()) for c in ("size", "digest", "digest2"))]))


def _first_of_each(digests: np.ndarray) -> np.ndarray:
    """Flags the first of equal rows."""
    order = np.lexsort((digests[:, 1], digests[:, 0]))
    out = np.zeros(len(digests), bool)
    out[order] = np.append(True, (np.diff(digests[order], axis=0) != 0).any(axis=1))[: len(digests)]
    return out


def own_shingles(docs: DataFrame, shards: int) -> DataFrame:
    """Per distinct set, how many of its shingles stand in no other (or fewer: short hashes may collide)."""
    whole = np.dtype((np.int64, 2))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in tx.chunks(batch.column(1)):
                row, shingles = shingle_sets(data, offsets)
                digests = set_digests(row, shingles, hi - lo)[1]
                once = _first_of_each(digests)[row]
                row, shingles = row[once], shingles[once]
                yield exchange.pack(digests, row, shingles.astype(np.uint32), (shingles >> np.uint64(32)) % np.uint64(shards))

    def joined(table: pa.Table, name: str, kind) -> np.ndarray:
        return np.frombuffer(b"".join(table[name].to_pylist()), kind)

    def count(table: pa.Table) -> pa.Table:
        digests, sizes, values = (joined(table, c, k) for c, k in (("doc_ids", whole), ("sizes", np.uint32), ("values", np.uint32)))
        once = _first_of_each(digests)
        values, digests, sizes = values[np.repeat(once, sizes)], digests[once], sizes[once].astype(np.int64)
        order = np.argsort(values)
        differs = np.concatenate([[True], np.diff(values[order]) != 0, [True]])
        alone = np.zeros(len(values), np.int64)
        alone[order] = differs[1:] & differs[:-1]
        own = np.add.reduceat(alone, np.cumsum(sizes) - sizes).astype(np.uint32)
        return pa.Table.from_batches([exchange.pack(digests, np.arange(len(digests)), own, digests[:, 0].view(np.uint64) % np.uint64(shards))])

    def add_up(table: pa.Table) -> pa.Table:
        digests, own = joined(table, "doc_ids", whole), joined(table, "values", np.uint32)
        order = np.lexsort((digests[:, 1], digests[:, 0]))
        first = np.flatnonzero(_first_of_each(digests[order]))
        return pa.table([*digests[order][first].T.copy(), np.add.reduceat(own[order].astype(np.int64), first)], ["digest", "digest2", "own"])

    return (docs.mapInArrow(send, exchange.PACKED).groupBy("shard").applyInArrow(count, exchange.PACKED)
            .groupBy("shard").applyInArrow(add_up, "digest long, digest2 long, own long"))


def with_shingles(docs: DataFrame) -> DataFrame:
    """Per row: the digests of its set and the shingles' hashes."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in tx.chunks(batch.column(0)):
                row, shingles = shingle_sets(data, offsets)
                size, digests = set_digests(row, shingles, hi - lo)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)), pa.int32()), pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([*map(pa.array, digests.T), lists], ["digest", "digest2", "shingles"])

    return docs.select("text").mapInArrow(spell, "digest long, digest2 long, shingles array<long>")


def _may_link(left: Column, size: Column, left2: Column, size2: Column, percent: int) -> Column:
    """Whether two sets can be alike that have at most ``left`` shingles in common, by either one's count."""
    return (((100 + percent) * F.least(left, left2) >= percent * (size + size2))
            & (100 * F.least(size, size2) >= percent * F.greatest(size, size2)))


def first_regions(texts: DataFrame, percent: int) -> DataFrame:
    """(region, node, size, left, rank): which texts share a rare shingle and may meet in a class of sizes.

    ``left`` is how many shingles of a text are at least as common as the region's, ``rank`` how common they all are.
    """
    shingles = texts.select("node", F.explode("shingles").alias("shingle"))
    spread = shingles.groupBy("shingle").agg(F.count("*").alias("texts"))
    ordered = shingles.join(spread, "shingle").groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("ordered"), F.avg(F.log("texts")).alias("rank"))
    size, least = F.col("size"), F.ceil(F.col("size") * percent / 100)
    rarest = ordered.withColumn("size", F.size("ordered")).select(
        "node", "rank", "size", F.posexplode(F.slice("ordered", F.lit(1), (size - least + 1).cast("int"))).alias("place", "entry"))
    size_class = lambda n: F.floor(F.log(n) / F.log(F.lit(SIZE_STEP)))
    placed = rarest.filter("entry.texts > 1").select(
        "node", "rank", "size", "entry.shingle", (size - F.col("place")).alias("left"),
        F.explode(F.sequence(size_class(least), size_class(size))).alias("class"))
    smallest = F.greatest(least, F.floor(F.pow(F.lit(SIZE_STEP), "class")))
    return placed.filter((100 + percent) * F.col("left") >= percent * (size + smallest)).select(
        F.xxhash64("shingle", "class").alias("region"), "node", "size", "left", "rank")


def _open(regions: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Regions where an inner text may still find a partner in another component, with their number of inner texts."""
    if links is not None:
        regions = regions.drop("component", "inners").join(connected_components(links), "node", "left").withColumn(
            "component", F.coalesce("component", "node"))
    seen = regions.groupBy("region").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count_if("inner").alias("inners"))
    return stored(regions.join(seen.filter("x <> y AND inners > 0").drop("x", "y"), "region"), "regions")


def _measured(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` with how many shingles they have in ``common`` and in ``total``."""
    a, b = (texts.select(F.col("node").alias(c), F.col("shingles").alias(f"set_{c}")) for c in ("a", "b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", common.alias("common"), (F.size("set_a") + F.size("set_b") - common).alias("total"))


def _pair(one: str, two: str) -> tuple[Column, Column]:
    return F.least(one, two).alias("a"), F.greatest(one, two).alias("b")


def _partners(members: DataFrame, others: DataFrame, percent: int) -> DataFrame:
    """Pairs of a region's members and some others of it that may be alike and are in different components."""
    others = others.select("region", *(F.col(c).alias(f"other_{c}") for c in ("node", "component", "size", "left")))
    alike = _may_link(F.col("left"), F.col("size"), F.col("other_left"), F.col("other_size"), percent)
    return members.join(others, "region").filter((F.col("component") != F.col("other_component")) & alike).select(
        *_pair("node", "other_node")).distinct()


def _cells(members: DataFrame, texts: DataFrame, percent: int, turn: int) -> tuple[DataFrame, DataFrame]:
    """Divide regions among several pivots each: the measured pairs, and the cells as new regions.

    An inner text stays inner in the cell of its nearest pivot only. Its partners are within ``reach`` of it, so that
    pivot is at most twice as much farther from them than their own nearest one, and they are replicated there.
    """
    reach = 1 - percent / 100
    slot = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(PIVOTS))
    pivots = members.filter("inner").groupBy("region", slot.alias("slot")).agg(F.min("node").alias("pivot")).drop("slot")
    placed = members.join(pivots, "region").filter("node <> pivot").withColumns(dict(zip("ab", _pair("node", "pivot"))))
    measured = stored(_measured(placed.select("a", "b").distinct(), texts), "distances")
    # A pivot has been compared with all texts of its region and needs no cell.
    placed = placed.join(measured, ["a", "b"]).withColumn("distance", 1 - F.col("common") / F.col("total")).join(
        pivots.select("region", F.col("pivot").alias("node")), ["region", "node"], "left_anti")
    nearest = placed.groupBy("region", "node").agg(F.min(F.struct("distance", "pivot")).alias("home"))
    cells = placed.join(nearest, ["region", "node"]).withColumn("inner", F.col("inner") & (F.col("pivot") == F.col("home.pivot")))
    radius = cells.filter("inner").groupBy("region", "pivot").agg(F.max("distance").alias("radius"))
    cells = cells.join(radius, ["region", "pivot"]).filter(
        F.col("distance") <= F.least(F.col("home.distance") + 2 * reach, F.col("radius") + reach) + 1e-9)
    return measured, cells.select(F.xxhash64("region", "pivot").alias("region"), "node", "size", "left", "component", "inner")


def linked_texts(texts: DataFrame, percent: int) -> DataFrame:
    """(node, component) of all texts that are linked to another one."""
    alike = F.col("common") * 100 >= F.col("total") * percent
    regions = _open(first_regions(texts, percent).withColumns({"component": F.col("node"), "inner": F.lit(True)}))
    pivots = regions.groupBy("region").agg(F.max_by(F.struct("node", "component", "size", "left"), F.struct("rank", "node")).alias("p"))
    links = stored(_measured(_partners(regions, pivots.select("region", "p.*"), percent), texts).filter(alike).select("a", "b"), "links")
    regions, turn = _open(regions.drop("rank"), links), 0
    while not regions.isEmpty():
        small, large = regions.filter(F.col("inners") <= SMALL_REGION), regions.filter(F.col("inners") > SMALL_REGION)
        measured, regions = _measured(_partners(small, small.filter("inner"), percent), texts), None
        if not large.isEmpty():
            distances, regions = _cells(large, texts, percent, turn)
            measured = measured.union(distances)
        links, turn = links.union(stored(measured.filter(alike).select("a", "b"), "links")), turn + 1
        if regions is None:
            break
        regions = _open(regions, links)
    return connected_components(links)


def jaccard_components(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` per row: documents are linked whose sets are ``percent`` alike or more.

    The component is named by its smallest id.
    """
    docs = docs.select("doc_id", tx.input_text(docs).alias("text"))
    rows = stored(document_sets(docs), "sets")
    distinct = rows.filter("size > 0").groupBy("digest", "digest2").agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"))
    shards = 8 + int(rows.agg(F.sum("size")).first()[0] or 0) // SHARD_SHINGLES
    shared = distinct.join(own_shingles(docs, shards), ["digest", "digest2"]).filter(
        100 * (F.col("size") - F.col("own")) >= percent * F.col("size")).drop("own", "size")
    shared = stored(shared.withColumn("node", F.monotonically_increasing_id()), "shared")
    ids = shared.select(F.col("doc_id").alias("id")).distinct()
    texts = docs.join(ids, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    texts = stored(with_shingles(texts).join(shared, ["digest", "digest2"]).dropDuplicates(["node"]).select("node", "shingles"), "texts")
    named = shared.join(linked_texts(texts, percent), "node")
    names = named.groupBy("component").agg(F.min("doc_id").alias("name"))
    named = named.join(names, "component").select("digest", "digest2", "name")
    named = distinct.join(named, ["digest", "digest2"], "left").select("digest", "digest2", F.coalesce("name", "doc_id").alias("name"))
    return rows.join(named, ["digest", "digest2"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("name", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The group of linked documents that each document belongs to."""
    return jaccard_components(spark.read.parquet(f"{folder}/documents.parquet"))

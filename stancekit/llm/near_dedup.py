"""Groups documents whose texts are near copies of each other.

A text is a set of weighted shingles: every run of five words, weighted by how
often it occurs in the text and how rare it is in the corpus. Improved
consistent weighted sampling draws a signature from it, such that two texts
agree in each element with a chance equal to their weighted Jaccard
similarity. Texts that agree in all elements of some band become candidates,
and the similarity of their texts decides.

Texts with the same words are collapsed first, however many there are. A near
copy shares most of its shingles, so texts with too many shingles that stand in
no other text are settled before any signature is drawn. The same bound rules
out pairs before their texts are read. Each text is first compared with one
leader, the text of its buckets that meets the most others, which in a group of
edited copies is the original. Texts of buckets that still hold several groups
are then dealt anew by their rarest shingles, one of which alike texts must
share, so texts with nothing but boilerplate in common do not meet. There, too,
members are compared with leaders rather than with each other, and with more of
them until every pair that agrees in a band is settled, so no link is lost and no
group is gathered in one task.

Shingle rarity is counted in a table of fixed size, which every task can hold;
shingles that share a cell share its count, so in a very large corpus only
passages far more common than the average lose weight. Texts of under five
words are one shingle; NULL and empty texts are copies of each other. Ids may
repeat: rows with one id count as one document. Rows with a NULL id stand apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from stancekit.llm import exchange
from stancekit.llm import text as tx
from stancekit.llm.storage import stored
from stancekit.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 14
BAND_ROWS = 3
RARITY_CELLS = 1 << 20
RARITY_SEGMENTS = 64
SHARD_SHINGLES = 1 << 23
MORE_LEADERS = 32
DRAWS = 1 << 15
MARKS = 1 << 25
COMPARED_BYTES = 1 << 19
WEIGHT_STEP = 1.05
# How far frequency in the text and rarity in the corpus move a shingle's weight from 1. Copies make their
# own shingles common, so with full weights the edited places would count most and part large groups.
EMPHASIS = 0.05


def row_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and count of each distinct shingle, sorted by row, and two 64-bit digests of each row's words."""
    words, bounds = tx.lower_words(data, offsets)
    grams, at = tx.shingles(words, bounds, SHINGLE_WORDS)
    row = tx.rows_of(at)
    prefix = tx.prefix_hashes(words & np.uint64(0xFFFFFFFF)), tx.prefix_hashes(words >> np.uint64(32))
    digests = [tx.span_hashes(p, bounds[:-1], bounds[1:]) for p in prefix]
    short = np.flatnonzero(np.diff(at) == 0)
    row, grams = np.concatenate([row, short]), np.concatenate([grams, digests[0][short]])
    # The row takes the place of the lowest bits while sorting; their number is fixed, as hashes must match across chunks.
    bits = np.uint64(tx.CHUNK_ROW_BITS)
    keys, count = np.unique((row.astype(np.uint64) << (np.uint64(64) - bits)) | (grams >> bits), return_counts=True)
    return (keys >> (np.uint64(64) - bits)).astype(np.int64), keys << bits, count, np.array(digests)


def cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def shingle_rarity(docs: DataFrame) -> np.ndarray:
    """Rarity of each cell, from 0 to 1: log of all documents over those with a shingle in the cell."""
    schema, width = "segment int, counts binary, documents long", RARITY_CELLS // RARITY_SEGMENTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, documents = np.zeros(RARITY_CELLS, np.int64), 0
        for batch in batches:
            documents += batch.num_rows
            for _, _, data, offsets in tx.chunks(batch.column(0)):
                total += np.bincount(cells(row_shingles(data, offsets)[1]), minlength=RARITY_CELLS)
        if documents:
            yield pa.RecordBatch.from_pydict({
                "segment": pa.array(range(RARITY_SEGMENTS), pa.int32()),
                "counts": pa.array([p.tobytes() for p in np.split(total, RARITY_SEGMENTS)], pa.binary()),
                "documents": pa.array([documents] * RARITY_SEGMENTS, pa.int64())})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, documents, segment = np.zeros(width, np.int64), 0, None
        for batch in batches:
            segment = batch["segment"][0]
            documents += sum(batch["documents"].to_pylist())
            for part in batch["counts"].to_pylist():
                total += np.frombuffer(part, np.int64)
        yield pa.RecordBatch.from_pydict({"segment": pa.array([segment.as_py()], pa.int32()), "counts": [total.tobytes()],
                                          "documents": [documents]})

    rows = (docs.select(tx.input_text(docs).alias("text")).mapInArrow(count, schema)
            .groupBy("segment").applyInArrow(add_up, schema).collect())
    out, documents = np.zeros(RARITY_CELLS, np.int64), 1
    for row in rows:
        out[row["segment"] * width :][:width] = np.frombuffer(row["counts"], np.int64)
        documents = row["documents"]
    # Cells hold the average load of unrelated shingles; only counts above it tell of common ones.
    common = np.maximum(out - np.median(out), 1)
    return (np.log(np.maximum(documents / common, 1)) / np.log(documents + 1)).astype(np.float32)


def shingle_weights(count: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF weights, damped to lie near 1."""
    return (1 + EMPHASIS * (np.log(count) + rarity)).astype(np.float32)


class Draws:
    """Tables of the random numbers that consistent weighted sampling needs, the same in every task."""

    def __init__(self):
        rng = np.random.default_rng(17)
        size = (BANDS * BAND_ROWS, DRAWS)
        self.step = rng.gamma(2, 1, size).astype(np.float32)
        self.shift = rng.random(size).astype(np.float32)
        self.cost = np.log(rng.gamma(2, 1, size)).astype(np.float32)
        self.salt = rng.integers(1, 1 << 63, BANDS * BAND_ROWS, np.uint64) | np.uint64(1)

    def sign(self, shingles: np.ndarray, weights: np.ndarray, first: np.ndarray) -> np.ndarray:
        """One hash per band for each row; ``first`` has where each row's shingles begin."""
        log_weight = np.log(weights)
        bands = np.zeros((BANDS, len(first)), np.uint64)
        for i in range(BANDS * BAND_ROWS):
            h = shingles * self.salt[i]
            h ^= h >> np.uint64(29)
            one, two = (h >> np.uint64(49)).astype(np.int64), (h >> np.uint64(34)).astype(np.int64) & (DRAWS - 1)
            step, shift = self.step[i][one], self.shift[i][one]
            level = np.floor(log_weight / step + shift)
            cost = self.cost[i][two] - step * (level - shift + 1)
            # Order floats as integers, so that the least cost and its sample are found together.
            bits = cost.view(np.int32)
            order = np.where(bits < 0, ~bits, bits | np.int32(-(1 << 31))).view(np.uint32).astype(np.uint64)
            sample = (h ^ (level.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) & np.uint64(0xFFFFFFFF)
            least = np.minimum.reduceat((order << np.uint64(32)) | sample, first)
            bands[i // BAND_ROWS] = tx.mix(bands[i // BAND_ROWS] + (least & np.uint64(0xFFFFFFFF)) + np.uint64(i + 1))
        return bands


def identified(docs: DataFrame, rarity) -> DataFrame:
    """Per document: two digests of its words and the total weight of its shingles."""

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in tx.chunks(batch.column(1)):
                row, shingles, count, digests = row_shingles(data, offsets)
                weight = np.bincount(row, shingle_weights(count, rarity.value[cells(shingles)]), hi - lo)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), *(pa.array(d.view(np.int64)) for d in digests),
                                                  pa.array(weight)], ["doc_id", "digest", "digest2", "weight"])

    return docs.mapInArrow(identify, T.StructType([
        docs.schema["doc_id"], T.StructField("digest", T.LongType()), T.StructField("digest2", T.LongType()),
        T.StructField("weight", T.DoubleType())]))


def lone_shingles(docs: DataFrame, shards: int) -> DataFrame:
    """Per digest, how many shingles of its text stand in no other text (or fewer: hashes may collide)."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in tx.chunks(batch.column(1)):
                row, shingles, _, digests = row_shingles(data, offsets)
                once = np.zeros(hi - lo, bool)
                once[np.unique(digests[0], return_index=True)[1]] = True
                row, shingles = row[once[row]], shingles[once[row]]
                yield exchange.pack(digests[0].view(np.int64), row, (shingles >> np.uint64(16)).astype(np.uint32),
                                    (shingles >> np.uint64(32)) % np.uint64(shards))

    def count(table: pa.Table) -> pa.Table:
        digests, sizes, values = exchange.unpack(table, np.uint32)
        once = np.zeros(len(digests), bool)
        once[np.unique(digests, return_index=True)[1]] = True
        values, digests, sizes = values[np.repeat(once, sizes)], digests[once], sizes[once]
        order = np.argsort(values)
        differs = np.concatenate([[True], np.diff(values[order]) != 0, [True]])
        alone = np.zeros(len(values), np.int64)
        alone[order] = differs[1:] & differs[:-1]
        return pa.table({"digest": digests, "alone": np.add.reduceat(alone, np.cumsum(sizes) - sizes)})

    return (docs.mapInArrow(send, exchange.PACKED).groupBy("shard").applyInArrow(count, "digest long, alone long")
            .groupBy("digest").agg(F.sum("alone").alias("alone")))


def marked_only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``id`` is among ``ids``, and a few others whose hashes share a mark with one of them.

    The marks are a table of fixed size that every task can hold, so no text is shuffled to be left out.
    """
    cell = (F.pmod(F.xxhash64("id"), F.lit(MARKS)) + 1).alias("cell")
    parts = ids.select(cell).groupBy(F.bitmap_bucket_number("cell").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")).collect()
    marks = np.zeros(MARKS // 8, np.uint8)
    for row in parts:
        bits = np.frombuffer(row["bits"], np.uint8)
        marks[(row["part"] - 1) * len(bits) :][: len(bits)] = bits
    table = docs.sparkSession.sparkContext.broadcast(marks)

    @F.arrow_udf(T.BooleanType())
    def marked(cells: pa.Array) -> pa.Array:
        at = cells.to_numpy() - 1
        return pa.array((table.value[at >> 3] >> (at & 7)) & 1 == 1)

    return docs.filter(marked(cell))


def signatures(docs: DataFrame, rarity) -> DataFrame:
    """Per document: two digests of its words and a hash per band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draws = Draws()
        for batch in batches:
            for lo, hi, data, offsets in tx.chunks(batch.column(1), 1 << 20):
                row, shingles, count, digests = row_shingles(data, offsets)
                first = np.flatnonzero(np.diff(row, prepend=-1))
                bands = draws.sign(shingles, shingle_weights(count, rarity.value[cells(shingles)]), first)
                flat = pa.array(bands.T.reshape(-1).view(np.int64))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(hi - lo + 1) * BANDS, pa.int32()), flat)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), pa.array(digests[0].view(np.int64)),
                                                  pa.array(digests[1].view(np.int64)), lists],
                                                 ["doc_id", "digest", "digest2", "bands"])

    return docs.mapInArrow(sign, T.StructType([
        docs.schema["doc_id"], T.StructField("digest", T.LongType()), T.StructField("digest2", T.LongType()),
        T.StructField("bands", T.ArrayType(T.LongType()))]))


def similarity(rarity):
    """A column function: weighted Jaccard similarity of two texts."""

    def weigh(column: pa.Array, lo: int, hi: int) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = tx.buffers(column.slice(lo, hi - lo))
        row, shingles, count, _ = row_shingles(data, offsets)
        keys = tx.mix(shingles + row.astype(np.uint64))
        return np.stack([row, keys.view(np.int64)]), shingle_weights(count, rarity.value[cells(shingles)])

    @F.arrow_udf(T.DoubleType())
    def compare(one: pa.Array, two: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for lo, hi, _, _ in tx.chunks(one, COMPARED_BYTES):
            (row, keys), weights = weigh(one, lo, hi)
            (row2, keys2), weights2 = weigh(two, lo, hi)
            _, here, there = np.intersect1d(keys, keys2, assume_unique=True, return_indices=True)
            common = np.bincount(row[here], np.minimum(weights[here], weights2[there]), hi - lo)
            total = np.bincount(row, weights, hi - lo) + np.bincount(row2, weights2, hi - lo)
            out.append(common / np.maximum(total - common, 1e-9))
        return pa.array(np.concatenate(out), pa.float64())

    return compare


def _may_be_alike(common: Column, weights: Column, threshold: float) -> Column:
    """Whether two texts of these total weights can reach the threshold when they share ``common`` at most."""
    return common * (1 + 1 / threshold) + 0.001 >= weights


def _met(members: DataFrame, leaders: DataFrame, threshold: float) -> DataFrame:
    """Members next to the leaders of their bucket that may be alike and are not known to belong together."""
    lead = leaders.select(*(F.col(c).alias(f"lead_{c}") for c in ("bucket", "doc", "component", "weight", "common", "bands", "met")))
    return members.join(lead, (F.col("bucket") == F.col("lead_bucket")) & (F.col("component") != F.col("lead_component"))
                        & _may_be_alike(F.least("common", "lead_common"), F.col("weight") + F.col("lead_weight"), threshold))


def _pairs(met: DataFrame) -> DataFrame:
    return met.select(F.least("doc", "lead_doc").alias("a"), F.greatest("doc", "lead_doc").alias("b"),
                      F.least("component", "lead_component").alias("ca"), F.greatest("component", "lead_component").alias("cb")).distinct()


def _leaders(members: DataFrame, wanted: int, turn: int) -> DataFrame:
    """Per bucket, up to ``wanted`` members that meet the most others."""
    slot = F.pmod(F.xxhash64("doc", F.lit(turn)), F.lit(wanted))
    first = F.struct(-F.col("met"), F.xxhash64("doc", F.lit(turn)), "doc")
    return stored(members.groupBy("bucket", slot.alias("slot")).agg(
        F.min_by(F.struct("doc", "component", "weight", "common", "bands", "met"), first).alias("l")).select("bucket", "l.*"), "leaders")


def _regroup(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members with the components that new links give them."""
    merged = connected_components(links).select(F.col("node").alias("component"), F.col("component").alias("into"))
    return members.join(merged, "component", "left").withColumn("component", F.coalesce("into", "component")).drop("into")


def _weighed_shingles(body: DataFrame, rarity) -> DataFrame:
    """Per text: its id and digest, the total weight of its shingles, and each one's hash and weight."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in tx.chunks(batch.column(1)):
                row, shingles, count, digests = row_shingles(data, offsets)
                weights = shingle_weights(count, rarity.value[cells(shingles)])
                bounds = pa.array(np.searchsorted(row, np.arange(hi - lo + 1)), pa.int32())
                each = pa.StructArray.from_arrays([pa.array(shingles.view(np.int64)), pa.array(weights)], ["shingle", "own_weight"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(digests[0].view(np.int64)),
                     pa.array(np.bincount(row, weights, hi - lo)), pa.ListArray.from_arrays(bounds, each)],
                    ["doc", "digest", "weight", "shingles"])

    return body.select("id", "text").mapInArrow(spell, T.StructType([
        T.StructField("doc", body.schema["id"].dataType), T.StructField("digest", T.LongType()),
        T.StructField("weight", T.DoubleType()), T.StructField("shingles", T.ArrayType(T.StructType([
            T.StructField("shingle", T.LongType()), T.StructField("own_weight", T.FloatType())])))]))


def _rare_buckets(members: DataFrame, body: DataFrame, rarity, threshold: float) -> DataFrame:
    """Deal the members of open buckets anew: a bucket holds texts that share a rare shingle and have similar weights.

    Two alike texts share one of the rarest shingles that make up ``1 - threshold`` of either's weight. ``common`` is
    the weight of that shingle and all that are no rarer, the most that two texts can share which first meet there.
    """
    open_texts = members.select("doc", "component", "bands", "met").dropDuplicates(["doc", "bands"])
    wanted = body.join(open_texts.select(F.col("doc").alias("id")).distinct(), "id", "left_semi")
    texts = stored(_weighed_shingles(wanted, rarity).dropDuplicates(["doc", "digest"]), "shingles")
    shingles = texts.select("doc", "digest", "weight", F.inline("shingles"))
    spread = shingles.groupBy("shingle").agg(F.count("*").alias("texts")).filter("texts > 1")
    rarer = Window.partitionBy("doc", "digest").orderBy(F.coalesce("texts", F.lit(1)), "shingle").rowsBetween(Window.unboundedPreceding, -1)
    placed = shingles.join(spread, "shingle", "left").withColumn(
        "common", F.col("weight") - F.coalesce(F.sum("own_weight").over(rarer), F.lit(0)))
    placed = placed.filter((F.col("texts") > 1) & (F.col("common") + 0.001 >= threshold * F.col("weight")))
    weight_class = lambda w: F.floor(F.log(w) / F.log(F.lit(WEIGHT_STEP)))
    placed = placed.select(
        "doc", "weight", "common", "shingle",
        F.explode(F.sequence(weight_class(F.col("weight") * threshold - 0.001), weight_class(F.col("weight")))).alias("class"))
    return placed.filter(_may_be_alike(F.col("common"), F.col("weight") + F.greatest(
        F.col("weight") * threshold - 0.001, F.pow(F.lit(WEIGHT_STEP), "class")), threshold)).select(
        F.xxhash64("shingle", "class").alias("bucket"), "doc", "weight", "common").join(open_texts, "doc")


def _open_members(members: DataFrame, threshold: float) -> DataFrame:
    """Members of buckets with several components, without those too unlike even the shortest text there."""
    buckets = members.groupBy("bucket").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.min("weight").alias("least"), F.count("*").alias("size"))
    return (members.join(buckets.filter("x <> y").drop("x", "y"), "bucket")
            .filter(_may_be_alike(F.col("common"), F.col("weight") + F.col("least"), threshold)).drop("least"))


def near_duplicates(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``(doc_id, group_id)`` for every distinct id: documents of one group are linked by near copies.

    The group is named by its smallest id.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", tx.input_text(docs).alias("text")).filter("doc_id IS NOT NULL")
    rarity = spark.sparkContext.broadcast(shingle_rarity(docs))
    known = stored(identified(docs, rarity), "texts")
    texts = known.groupBy("digest", "digest2").agg(F.min("doc_id").alias("doc"), F.first("weight").alias("weight"))

    # Only texts that share enough of their shingles can have a near copy. Each shingle weighs 1 at least.
    shards = 8 + int(known.agg(F.sum("weight")).first()[0] or 0) // SHARD_SHINGLES
    compared = stored(texts.join(lone_shingles(docs, shards), "digest").withColumn("common", F.col("weight") - F.col("alone"))
                      .filter(_may_be_alike(F.col("common"), F.col("weight") + F.col("common"), threshold)).drop("alone"), "compared")
    wanted = compared.select(F.col("doc").alias("id")).distinct()
    body = stored(marked_only(docs.withColumnRenamed("doc_id", "id"), wanted).join(wanted, "id"), "compared-texts")
    signed = signatures(body.withColumnRenamed("id", "doc_id"), rarity).dropDuplicates(["digest", "digest2"]).drop("doc_id")
    members = compared.join(signed, ["digest", "digest2"]).select(
        "doc", "weight", "common", "bands", F.posexplode("bands").alias("band", "hash")).select(
        "doc", "weight", "common", "bands", "band", F.xxhash64("band", "hash").alias("bucket"), F.col("doc").alias("component"))
    members = stored(_open_members(stored(members, "signatures"), threshold)
                     .withColumn("met", F.sum("size").over(Window.partitionBy("doc"))).drop("size"), "buckets")

    def alike(pairs: DataFrame) -> DataFrame:
        left = stored(pairs, "pairs").join(body.withColumnRenamed("text", "text_a"), F.col("a") == F.col("id")).drop("id")
        both = left.join(body.withColumnRenamed("text", "text_b"), F.col("b") == F.col("id")).drop("id")
        measured = both.select("ca", "cb", similarity(rarity)("text_a", "text_b").alias("similarity"))
        return stored(measured.filter(F.col("similarity") >= threshold).select(
            F.col("ca").alias("a"), F.col("cb").alias("b")).distinct(), "links")

    links = None
    if not members.isEmpty():
        # Each text is first compared with the best connected leader it meets, which settles most groups.
        best = F.max_by(F.struct("component", "lead_doc", "lead_component"), F.struct("lead_met", "lead_doc")).alias("l")
        links = alike(_pairs(_met(members, _leaders(members, 1, 0), threshold).groupBy("doc").agg(best).select("doc", "l.*")))
        members = stored(_open_members(_regroup(members, links), threshold).drop("size"), "buckets")
    if not members.isEmpty():
        members = stored(_open_members(_rare_buckets(members, body, rarity, threshold), threshold).drop("size"), "buckets")
    same_band = reduce(Column.__or__, (F.col("bands")[i] == F.col("lead_bands")[i] for i in range(BANDS)))
    leaders_wanted, turn = 1, 1
    while not members.isEmpty():
        leaders = _leaders(members, leaders_wanted, turn)
        found = alike(_pairs(_met(members, leaders, threshold).filter(same_band)))
        links = links.union(found)
        rest = members.join(leaders.select("bucket", "doc"), ["bucket", "doc"], "left_anti")
        members = stored(_open_members(_regroup(rest, found), threshold).drop("size"), "buckets")
        leaders_wanted, turn = leaders_wanted * MORE_LEADERS, turn + 1

    named = texts.select("digest", "digest2", "doc")
    if links is not None:
        groups = connected_components(links)
        named = named.join(groups, F.col("doc") == F.col("node"), "left").select(
            "digest", "digest2", F.coalesce("component", "doc").alias("doc"))
    grouped = known.select("doc_id", "digest", "digest2").join(named, ["digest", "digest2"])
    return grouped.groupBy("doc_id").agg(F.min("doc").alias("group_id"))


def keep_one_of_each(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """The documents without near copies of smaller id; rows with a NULL id stay."""
    name, = tx.unused_names(docs, "copy_id")
    extra = near_duplicates(docs, threshold).filter("doc_id <> group_id").select(F.col("doc_id").alias(name))
    return docs.join(extra, F.col("doc_id") == F.col(name), "left_anti")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))

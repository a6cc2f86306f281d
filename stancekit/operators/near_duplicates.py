"""Near-duplicate comment clusters: MinHash banding, then connected components.

1. Each document's shingles (token trigrams, or tokens for short texts) get
   a MinHash signature of ``hashes`` values, computed with native hashing.
2. The signature is cut into ``bands``; documents sharing a band bucket are
   candidates. A few leaders of each bucket are compared with its members.
3. A link is kept when the two signatures agree on at least ``threshold``
   of their positions (an estimate of Jaccard similarity).
4. Connected components of the links are the clusters. Members outside their
   bucket's largest cluster lead in later rounds, until every two members of a
   bucket are in one cluster or were compared. A bucket of near copies thus
   needs one comparison per member, and no link is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancekit.operators.components import connected_components


def shingles(toks) -> F.Column:
    t = F.col(toks) if isinstance(toks, str) else toks
    n = F.greatest(F.size(t) - 2, F.lit(0))
    tri = F.zip_with(F.zip_with(F.slice(t, 1, n), F.slice(t, 2, n), lambda a, b: F.concat(a, F.lit(" "), b)),
                     F.slice(t, 3, n), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.when(F.size(t) >= 3, tri).otherwise(t))


def signatures(docs: DataFrame, key: str, shingle_col: str, hashes: int = 32) -> DataFrame:
    """MinHash signature (array of ``hashes`` longs) per document."""
    sig = F.array(*[
        F.array_min(F.transform(shingle_col, lambda s, i=i: F.xxhash64(F.lit(i), s))) for i in range(hashes)
    ])
    return docs.select(key, F.when(F.size(shingle_col) > 0, sig).alias("sig"))


def shared_buckets(sigs: DataFrame, key: str, hashes: int = 32, bands: int = 8) -> DataFrame:
    """(key, bucket) for every band bucket that two or more documents share."""
    width = hashes // bands
    placed = sigs.select(key, F.explode(F.array(*[
        F.struct(F.lit(b).alias("band"), F.xxhash64(F.lit(b), F.slice("sig", b * width + 1, width)).alias("hash"))
        for b in range(bands)
    ])).alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("bucket")
    return placed.join(shared, "bucket").select(key, "bucket")


def new_leaders(members: DataFrame, led: DataFrame, key: str, count: int) -> DataFrame:
    """(bucket, rep, rep_cluster): up to ``count`` members per bucket outside its largest cluster that have not led yet."""
    sizes = members.groupBy("bucket", "cluster").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("bucket").agg(F.max(F.struct("n", "cluster")).alias("top")).select("bucket", "top.cluster")
    return members.join(largest, ["bucket", "cluster"], "left_anti").join(led, ["bucket", key], "left_anti") \
        .groupBy("bucket", F.pmod(F.xxhash64(key), F.lit(count)).alias("slot")) \
        .agg(F.min(F.struct(F.col(key).alias("rep"), F.col("cluster").alias("rep_cluster"))).alias("first")) \
        .select("bucket", "first.*")


def verified_edges(edges: DataFrame, sigs: DataFrame, key: str, threshold: float) -> DataFrame:
    a = sigs.select(F.col(key), F.col("sig").alias("sa"))
    b = sigs.select(F.col(key).alias("rep"), F.col("sig").alias("sb"))
    j = edges.join(a, key).join(b, "rep")
    agree = F.aggregate(F.zip_with("sa", "sb", lambda x, y: (x == y).cast("int")), F.lit(0), lambda acc, v: acc + v)
    return j.filter(agree >= F.lit(threshold) * F.size("sa")).select(key, "rep")


def linked_documents(sigs: DataFrame, key: str, hashes: int, bands: int, threshold: float) -> DataFrame:
    """(node, component) of all documents that are linked to another one."""
    buckets = shared_buckets(sigs, key, hashes, bands).checkpoint()
    led = buckets.limit(0)
    links = sigs.select(F.col(key).alias("a"), F.col(key).alias("b")).limit(0)
    comps, count = connected_components(links), 1
    while True:
        members = buckets.join(comps, F.col(key) == F.col("node"), "left").select(
            key, "bucket", F.coalesce("component", key).alias("cluster")).checkpoint()
        leaders = new_leaders(members, led, key, count).checkpoint()
        if leaders.isEmpty():
            return comps
        pairs = members.join(leaders, "bucket").filter(F.col("cluster") != F.col("rep_cluster")).select(key, "rep").distinct()
        found = verified_edges(pairs, sigs, key, threshold).select(F.col(key).alias("a"), F.col("rep").alias("b"))
        links = links.union(found).checkpoint()
        led = led.union(leaders.select(F.col("rep").alias(key), "bucket")).checkpoint()
        comps, count = connected_components(links), 4 * count


def near_duplicate_clusters(docs: DataFrame, key: str, toks: str, hashes: int = 32, bands: int = 8,
                            threshold: float = 0.8) -> DataFrame:
    """(key, cluster, cluster_size) for documents in clusters of two or more.

    Documents with the same shingles are collapsed to the smallest key before
    any comparison, so a text posted very often loads no bucket.
    """
    sh = docs.select(key, shingles(toks).alias("__sh"))
    every = signatures(sh, key, "__sh", hashes).checkpoint().filter(F.col("sig").isNotNull())
    sigs = every.groupBy("sig").agg(F.min(key).alias(key)).select(key, "sig").checkpoint()
    comps = linked_documents(sigs, key, hashes, bands, threshold)
    named = sigs.join(comps, F.col(key) == F.col("node"), "left").select(
        "sig", F.coalesce("component", key).alias("cluster"))
    members = every.join(named, "sig").select(key, "cluster")
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size")).filter("cluster_size > 1")
    return members.join(sizes, "cluster").select(key, "cluster", "cluster_size")

"""Approximate aggregates that stay cheap at very large scale.

* distinct authors per day: HyperLogLog++ sketches, merged per day, with an
  exact count for small days where the sketch's error would show;
* score quantiles per day: Greenwald-Khanna summaries (``percentile_approx``)
  with rank error at most n / accuracy;
* most frequent terms: a per-task heavy-hitter summary (the task's top terms
  by exact local count) merged across tasks, so only a bounded number of rows
  per task is shuffled however long the term tail is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancekit.functions.scalar import epoch_day


def approx_distinct_per_day(df: DataFrame, col: str = "author", rsd: float = 0.01,
                            exact_below: int = 1000) -> DataFrame:
    """Estimated distinct non-NULL values of ``col`` per UTC day of ``created_utc``.

    Days whose estimate is below ``exact_below`` are counted exactly in a
    second, small aggregation (only those days' rows are read again), so
    small days are exact and large days carry the sketch's relative error.
    """
    d = df.select(epoch_day("created_utc").alias("date"), F.col(col).alias("__v"))
    est = d.groupBy("date").agg(F.approx_count_distinct("__v", rsd).alias("approx"))
    small = est.filter(F.col("approx") < F.lit(exact_below)).select("date")
    exact = d.join(F.broadcast(small), "date", "left_semi").filter(F.col("__v").isNotNull()) \
        .groupBy("date").agg(F.countDistinct("__v").alias("exact"))
    return est.join(exact, "date", "left").select(
        "date", F.coalesce(F.col("exact"), F.col("approx")).cast("bigint").alias("authors"))


def approx_quantiles_per_day(df: DataFrame, col: str = "score", quantiles=(0.5, 0.9, 0.99),
                             accuracy: int = 10000) -> DataFrame:
    """Row count and approximate quantiles of ``col`` per UTC day (NULL values skipped)."""
    d = df.filter(F.col(col).isNotNull()).select(epoch_day("created_utc").alias("date"), F.col(col).alias("v"))
    q = d.groupBy("date").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", list(quantiles), accuracy).alias("qs"),
    )
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return q.select("date", "n", *[F.col("qs")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def approx_top_terms(docs: DataFrame, k: int = 100, terms: str = "terms", tracked: int = 100_000,
                     exclude: tuple[str, ...] = ("",)) -> DataFrame:
    """Approximate ``k`` most frequent terms with estimated occurrence counts.

    One frequent-items sketch of ``tracked`` counters per task, merged by Spark;
    an estimate is off by at most a few times total / ``tracked``.
    """
    d = docs.select(F.explode_outer(terms).alias("term")).filter(F.col("term").isNotNull() & ~F.col("term").isin(*exclude))
    top = d.agg(F.expr(f"approx_top_k(term, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top")).select(
        F.col("item").alias("term"), F.col("count").cast("bigint").alias("occurrences")).orderBy(
        F.col("occurrences").desc(), "term")

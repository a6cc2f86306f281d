"""Sentiment-rate reports over scored comments.

Every report is a mean of the 0/1 ``pos`` and ``neg`` flags per group. The
aggregations are partial + final (map-side combine), so a hot group such as a
megathread or a burst day is pre-aggregated in every task before the shuffle
and never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stancekit.functions.scalar import US_STATES, epoch_day, epoch_day_number, epoch_hour, score_bucket


def rates(df: DataFrame, keys: list, positive: str = "Positive", negative: str = "Negative",
          count_as: str | None = None) -> DataFrame:
    """Mean of ``pos`` and of ``neg`` per group (NULL keys form a group)."""
    aggs = [F.avg("pos").alias(positive), F.avg("neg").alias(negative)]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*keys).agg(*aggs)


def min_support(df: DataFrame, count_col: str = "comment_rows", more_than: int = 10) -> DataFrame:
    """Keep groups with more than ``more_than`` rows."""
    return df.filter(F.col(count_col) > F.lit(more_than))


def submission_rates(scored: DataFrame, more_than: int = 10) -> DataFrame:
    """Rates per (submission_id, title) for threads with more than ``more_than`` rows."""
    r = rates(scored, ["submission_id", "title"], "pos_pct", "neg_pct", count_as="comment_rows")
    return min_support(r, "comment_rows", more_than).select(
        "submission_id", "title", "pos_pct", "neg_pct", "comment_rows")


def top_k(df: DataFrame, by: str, k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest ``by``; ties by submission id, then title (NULL first).

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of k rows per partition, never a full sort.
    """
    return df.orderBy(F.col(by).desc(), F.col("submission_id").asc(), F.col("title").asc_nulls_first()).limit(k)


def top_positive_submissions(scored: DataFrame, k: int = 10, more_than: int = 10) -> DataFrame:
    return top_k(submission_rates(scored, more_than), "pos_pct", k).select(
        "submission_id", "title", "pos_pct", "neg_pct")


def top_negative_submissions(scored: DataFrame, k: int = 10, more_than: int = 10) -> DataFrame:
    return top_k(submission_rates(scored, more_than), "neg_pct", k).select(
        "submission_id", "title", "pos_pct", "neg_pct")


def controversial_threads(scored: DataFrame, k: int = 10, more_than: int = 10) -> DataFrame:
    """Threads where both flags are most common: the smaller rate, largest first."""
    r = submission_rates(scored, more_than).withColumn("balance", F.least("pos_pct", "neg_pct"))
    return top_k(r, "balance", k).select("submission_id", "title", "pos_pct", "neg_pct", "balance")


def daily_rates(scored: DataFrame) -> DataFrame:
    """Rates per UTC calendar day of creation; empty days are not filled."""
    return rates(scored.withColumn("date", epoch_day("created_utc")), ["date"])


def keep_states(df: DataFrame, col: str = "author_flair_text", names: list[str] | None = None) -> DataFrame:
    """Rows whose flair is exactly one of the state names (case and spaces count)."""
    return df.filter(F.col(col).isin(*(names or US_STATES)))


def state_rates(scored: DataFrame) -> DataFrame:
    """Rates per US state taken from the flair text."""
    s = keep_states(scored).withColumn("state", F.col("author_flair_text"))
    return rates(s, ["state"])


def daily_state_rates(scored: DataFrame) -> DataFrame:
    s = keep_states(scored).select(
        epoch_day("created_utc").alias("date"), F.col("author_flair_text").alias("state"), "pos", "neg")
    return rates(s, ["date", "state"], count_as="comment_rows").select(
        "date", "state", "comment_rows", "Positive", "Negative")


def submission_score_rates(scored: DataFrame) -> DataFrame:
    """Rates per exact thread score, weighted by comment."""
    return rates(scored, ["submission_score"])


def comment_score_rates(scored: DataFrame) -> DataFrame:
    """Rates per exact comment score."""
    return rates(scored, ["comment_score"])


def score_bucket_rates(scored: DataFrame, col: str = "comment_score") -> DataFrame:
    """Rates per power-of-two bucket of a vote score."""
    b = scored.withColumn("bucket", score_bucket(col))
    return rates(b, ["bucket"], count_as="comment_rows").select(
        "bucket", "comment_rows", "Positive", "Negative")


def author_rates(scored: DataFrame, more_than: int = 10) -> DataFrame:
    """Rates per author with more than ``more_than`` rows; NULL and ``[deleted]`` are left out."""
    a = scored.filter(F.col("author").isNotNull() & (F.col("author") != F.lit("[deleted]")))
    r = rates(a, ["author"], "pos_pct", "neg_pct", count_as="comment_rows")
    return min_support(r, "comment_rows", more_than).select("author", "comment_rows", "pos_pct", "neg_pct")


def hourly_thread_activity(scored: DataFrame) -> DataFrame:
    """Comment, positive and negative row counts per thread and UTC hour."""
    h = scored.withColumn("hour", epoch_hour("created_utc"))
    return h.groupBy("submission_id", "hour").agg(
        F.count(F.lit(1)).alias("comment_rows"),
        F.sum("pos").cast("bigint").alias("pos_rows"),
        F.sum("neg").cast("bigint").alias("neg_rows"),
    )


def rolling_rates(scored: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day rates per day, weighted by comment.

    Rows are first summed per day (a few thousand rows at any scale), then a
    range window over the day number adds the trailing days, so days without
    rows still belong to later windows.
    """
    daily = scored.groupBy(epoch_day_number("created_utc").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("pos").alias("pos_rows"), F.sum("neg").alias("neg_rows"))
    w = Window.orderBy("day").rangeBetween(-(days - 1), 0)
    out = daily.select(
        "day",
        F.sum("rows").over(w).alias("window_rows"),
        F.sum("pos_rows").over(w).alias("wpos"),
        F.sum("neg_rows").over(w).alias("wneg"),
    )
    return out.select(
        F.date_format(F.date_from_unix_date("day"), "yyyy-MM-dd").alias("date"),
        F.col("window_rows").cast("bigint").alias("window_rows"),
        (F.col("wpos") / F.col("window_rows")).alias(f"Positive{days}"),
        (F.col("wneg") / F.col("window_rows")).alias(f"Negative{days}"),
    )


def top_threads_per_day(scored: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest threads of each UTC day, ties by submission id.

    Rows are aggregated per (day, thread) first, so the ranking window sees one
    row per thread and day, never the raw comments of a busy thread.
    """
    per = scored.groupBy(epoch_day("created_utc").alias("date"), "submission_id").agg(
        F.count(F.lit(1)).alias("comment_rows"), F.avg("pos").alias("pos_pct"), F.avg("neg").alias("neg_pct"))
    w = Window.partitionBy("date").orderBy(F.col("comment_rows").desc(), F.col("submission_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select(
        "date", F.col("rank").cast("int").alias("rank"), "submission_id", "comment_rows", "pos_pct", "neg_pct")


def threshold_sweep(probs: DataFrame, thresholds: list[float] | None = None) -> DataFrame:
    """Share of rows with probability strictly above each cut-off, in one pass.

    One aggregate computes every threshold's count at once, so the scored rows
    are read a single time however many cut-offs are asked for.
    """
    thresholds = thresholds or [round(0.05 * i, 2) for i in range(1, 11)]
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, t in enumerate(thresholds):
        aggs.append(F.sum((F.col("p_pos") > F.lit(t)).cast("long")).alias(f"p{i}"))
        aggs.append(F.sum((F.col("p_neg") > F.lit(t)).cast("long")).alias(f"n{i}"))
    totals = probs.agg(*aggs)
    rows = [
        F.struct(F.lit(float(t)).alias("threshold"), F.col(f"p{i}").alias("p"), F.col(f"n{i}").alias("q"))
        for i, t in enumerate(thresholds)
    ]
    exploded = totals.select("n", F.explode(F.array(*rows)).alias("r"))
    return exploded.select(
        F.col("r.threshold").alias("threshold"),
        F.try_divide(F.col("r.p"), F.col("n")).alias("positive_share"),
        F.try_divide(F.col("r.q"), F.col("n")).alias("negative_share"),
    )

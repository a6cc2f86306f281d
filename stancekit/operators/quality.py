"""Data-quality reports on the raw dumps and labels, run before the corpus is built."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancekit.functions.scalar import US_STATES, label_class
from stancekit.operators.corpus import thread_key

LABEL_TARGETS = {"dem": "labeldem", "gop": "labelgop", "djt": "labeldjt"}


def _unpivot_labels(labels: DataFrame, targets: dict[str, str]) -> DataFrame:
    """One row per (label row, target) with the raw value, via a single ``stack``."""
    pieces = ", ".join(f"'{name}', `{col}`" for name, col in targets.items())
    return labels.selectExpr("Input_id", f"stack({len(targets)}, {pieces}) AS (target, label_value)")


def label_distribution(labels: DataFrame, targets: dict[str, str] | None = None) -> DataFrame:
    """Rows per raw label value and target, with how the job reads the value."""
    long = _unpivot_labels(labels, targets or LABEL_TARGETS)
    counted = long.groupBy("target", "label_value").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("target", "label_value", "rows", label_class("label_value").alias("class"))


def label_conflicts(labels: DataFrame, targets: dict[str, str] | None = None) -> DataFrame:
    """Comments labelled two or more times with differing values, per target.

    NULL counts as a value of its own; identical repeats are no conflict.
    """
    long = _unpivot_labels(labels, targets or LABEL_TARGETS)
    per = long.groupBy("Input_id", "target").agg(
        F.count(F.lit(1)).alias("label_rows"),
        F.countDistinct("label_value").alias("nonnull_values"),
        F.max(F.col("label_value").isNull().cast("int")).alias("has_null"),
    )
    per = per.withColumn("distinct_values", (F.col("nonnull_values") + F.col("has_null")).cast("bigint"))
    return per.filter((F.col("label_rows") >= 2) & (F.col("distinct_values") >= 2)).select(
        "Input_id", "target", "label_rows", "distinct_values")


def thread_activity_summary(comments: DataFrame) -> DataFrame:
    """Per link id: rows, distinct comments, distinct authors and creation range."""
    return comments.groupBy("link_id").agg(
        F.count(F.lit(1)).alias("comment_rows"),
        F.countDistinct("id").alias("distinct_ids"),
        F.countDistinct("author").alias("distinct_authors"),
        F.min("created_utc").alias("first_created"),
        F.max("created_utc").alias("last_created"),
    )


def repeated_bodies(comments: DataFrame, min_ids: int = 2) -> DataFrame:
    """Exact body texts found under two or more distinct comment ids.

    Counting runs on SHA-256 digests of the bodies, so the shuffles carry
    32-byte keys instead of texts of up to tens of kilobytes; the text is
    fetched afterwards only for the digests that qualify.
    """
    c = comments.filter(F.col("body").isNotNull()).select("id", "body", F.sha2("body", 256).alias("__digest"))
    per_id = c.groupBy("__digest", "id").agg(F.count(F.lit(1)).alias("rows"))
    per_body = per_id.groupBy("__digest").agg(
        F.count(F.lit(1)).alias("distinct_ids"),
        F.sum("rows").cast("bigint").alias("comment_rows"),
    ).filter(F.col("distinct_ids") >= min_ids)
    texts = c.select("__digest", "body").join(per_body.select("__digest"), "__digest", "left_semi") \
        .groupBy("__digest").agg(F.first("body").alias("body"))
    return per_body.join(texts, "__digest").select("body", "distinct_ids", "comment_rows")


def unmatched_flairs(comments: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Flair texts that are not an exact state name, with the state they nearly match.

    ``near_state`` is the state equal to the flair after trimming spaces and
    tabs and ignoring ASCII case. The 51-row name table has a proven size, so
    it is broadcast.
    """
    names = names or US_STATES
    spark = comments.sparkSession
    states = spark.createDataFrame([(n, n.lower()) for n in names], "near_state string, __key string")
    f = comments.filter(F.col("author_flair_text").isNotNull() & ~F.col("author_flair_text").isin(*names))
    counted = f.groupBy("author_flair_text").agg(F.count(F.lit(1)).alias("comment_rows"))
    trimmed = F.regexp_replace(F.col("author_flair_text"), r"^[ \t]+|[ \t]+$", "")
    ascii_lower = F.translate(trimmed, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    keyed = counted.withColumn("__key", ascii_lower)
    return keyed.join(F.broadcast(states), "__key", "left").select(
        "author_flair_text", "comment_rows", "near_state")


VALIDATION_RULES = [
    "null_body", "removed_body", "blank_body", "bad_link_id", "missing_thread",
    "null_score", "repeated_row", "repeated_id",
]


def validate_comment_records(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Rows breaking each basic rule, zero counts included, in one row per rule.

    Row-level rules are counted in one aggregate over the comments; the
    repeat rules group rows by id and crawl time, which copies of a row share,
    so no body is shuffled.
    """
    body = F.col("body")
    well_formed = F.col("link_id").rlike(r"^t3_[0-9a-z]+\z")
    threads = submissions.select(F.col("id").alias("__thread")).distinct().withColumn("__known", F.lit(True))
    # Flags per thread first, so that no comment body passes the join.
    flags = {
        "null_body": body.isNull(),
        "removed_body": body.isin("[deleted]", "[removed]"),
        "blank_body": body.rlike(r"^[ \t\r\n]*\z"),
        "bad_link_id": ~F.coalesce(well_formed, F.lit(False)),
        "null_score": F.col("score").isNull(),
    }
    per_thread = comments.groupBy(F.when(well_formed, thread_key()).alias("__thread")).agg(
        F.count(F.lit(1)).alias("__rows"), *[F.sum(f.cast("long")).alias(n) for n, f in flags.items()])
    row_rules = per_thread.join(threads, "__thread", "left").agg(
        *[F.sum(n).alias(n) for n in flags],
        F.sum(F.when(F.col("__thread").isNotNull() & F.col("__known").isNull(), F.col("__rows"))).alias("missing_thread"))
    copies = comments.groupBy("id", "retrieved_at").agg(F.count(F.lit(1)).alias("__copies"))
    per_id = copies.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum(F.col("__copies") - 1).alias("extra"))
    rep = per_id.agg(
        F.sum("extra").alias("repeated_row"),
        F.sum((F.col("versions") >= 2).cast("long")).alias("repeated_id"),
    )
    row_names = [r for r in VALIDATION_RULES if r not in ("repeated_row", "repeated_id")]
    a = row_rules.selectExpr(
        f"stack({len(row_names)}, " + ", ".join(f"'{r}', CAST(coalesce({r}, 0) AS BIGINT)" for r in row_names)
        + ") AS (rule, rows)")
    b = rep.selectExpr(
        "stack(2, 'repeated_row', CAST(coalesce(repeated_row, 0) AS BIGINT), "
        "'repeated_id', CAST(coalesce(repeated_id, 0) AS BIGINT)) AS (rule, rows)")
    return a.unionByName(b)


def author_state_consistency(comments: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Authors whose exact state flairs name two or more different states.

    Such authors spread one person's comments over several rows of the state
    report. NULL and ``[deleted]`` authors are left out; counts include
    repeated rows.
    """
    names = names or US_STATES
    a = comments.filter(F.col("author").isNotNull() & (F.col("author") != F.lit("[deleted]"))
                        & F.col("author_flair_text").isin(*names))
    per = a.groupBy("author").agg(
        F.countDistinct("author_flair_text").alias("distinct_states"),
        F.count(F.lit(1)).alias("state_rows"),
    )
    return per.filter(F.col("distinct_states") >= 2)

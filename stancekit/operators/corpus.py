"""Training set and scoring corpus: the two tables every model and report reads.

Both are plain filters, equi-joins and projections, so Catalyst pushes the
column selection into the Parquet scans and AQE picks the join strategy at
run time (broadcast for a small thread table, a skew-split sort-merge join
when one megathread holds a large share of the comments).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancekit.functions.filters import is_quote, is_sarcasm, kept_by_text_filters
from stancekit.functions.scalar import negative_label, positive_label, strip_prefix
from stancekit.functions.text import with_terms

CORPUS_COLUMNS = [
    "id", "created_utc", "author_flair_text", "comment_score", "terms",
    "submission_id", "title", "submission_score",
]


def drop_quotes(df: DataFrame, text: str = "body") -> DataFrame:
    """Drop quote replies (bodies opening with the token ``&gt``)."""
    return df.filter(~is_quote(F.col(text)))


def drop_sarcasm(df: DataFrame, text: str = "body") -> DataFrame:
    """Drop comments holding the standalone token ``/s``."""
    return df.filter(~is_sarcasm(F.col(text)))


def text_filtered(comments: DataFrame, text: str = "body") -> DataFrame:
    """Comments with a body that is neither a quote reply nor sarcastic."""
    return comments.filter(kept_by_text_filters(F.col(text)))


def thread_key(link_id="link_id"):
    """The submission id a comment points to: its link id without the 3-character kind prefix."""
    return strip_prefix(F.col(link_id) if isinstance(link_id, str) else link_id, 3)


def attach_submissions(comments: DataFrame, submissions: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Inner join of comments to their thread; NULL link ids never join.

    Nothing is deduplicated, so a re-crawled thread multiplies its comments.
    Returns the comment columns plus ``submission_id``, ``title`` and
    ``submission_score``.
    """
    subs = submissions.select(
        F.col("id").alias("submission_id"),
        F.col("title"),
        F.col("score").alias("submission_score"),
        *[F.col(c) for c in (extra or [])],
    )
    keyed = comments.withColumn("__thread", thread_key()).filter(F.col("__thread").isNotNull())
    return keyed.join(subs, keyed["__thread"] == subs["submission_id"], "inner").drop("__thread")


def scoring_corpus(comments: DataFrame, submissions: DataFrame, with_author: bool = False,
                   with_terms_col: bool = True) -> DataFrame:
    """Text filters, thread join and the report columns, with the body's terms.

    Filtering runs before the join and tokenising after it, so only kept,
    matched comments are tokenised.
    """
    cols = ["id", "body", "link_id", "created_utc", "author_flair_text", "score"]
    if with_author:
        cols.append("author")
    kept = text_filtered(comments.select(*cols))
    joined = attach_submissions(kept, submissions)
    if with_terms_col:
        joined = with_terms(joined, "body", "terms")
    out = [
        "id", "created_utc", "author_flair_text", F.col("score").alias("comment_score"),
        *(["terms"] if with_terms_col else []),
        "submission_id", "title", "submission_score",
    ]
    if with_author:
        out.append("author")
    return joined.select(*out)


def attach_labels(comments: DataFrame, labels: DataFrame, targets: list[str] | None = None,
                  extra: list[str] | None = None) -> DataFrame:
    """Inner join of hand labels to comments on ``id = Input_id`` (exact string equality).

    A comment with k rows labelled in m rows gives k*m rows; quote and
    sarcasm filters are not applied to training rows.
    """
    targets = targets or ["labeldjt"]
    lab = labels.select(F.col("Input_id").alias("comment_id"), *targets)
    com = comments.select("id", "body", *(extra or []))
    return com.join(lab, com["id"] == lab["comment_id"], "inner").drop("id")


def training_set(comments: DataFrame, labels: DataFrame, target: str = "labeldjt",
                 extra: list[str] | None = None) -> DataFrame:
    """Labelled comments as terms with 0/1 ``positive`` and ``negative`` targets.

    Rows with a NULL body are skipped; any label other than exactly ``1`` or
    ``-1`` (NULL, ``' 1'``, ``'1.0'``) gives 0 and 0 and the row stays.
    ``extra`` names further columns of the comments to keep.
    """
    joined = attach_labels(comments, labels, [target], extra).filter(F.col("body").isNotNull())
    termed = with_terms(joined, "body", "terms")
    return termed.select(
        "comment_id",
        "terms",
        F.col(target).alias(target),
        positive_label(target).alias("positive"),
        negative_label(target).alias("negative"),
        *(extra or []),
    )


def multi_target_training_set(comments: DataFrame, labels: DataFrame,
                              targets: list[str]) -> DataFrame:
    """Labelled comments as terms with ``<target>_positive`` / ``<target>_negative`` columns."""
    joined = attach_labels(comments, labels, targets).filter(F.col("body").isNotNull())
    termed = with_terms(joined, "body", "terms")
    flags = []
    for t in targets:
        flags += [positive_label(t).alias(f"{t}_positive"), negative_label(t).alias(f"{t}_negative")]
    return termed.select("comment_id", "terms", *flags)


def row_counts(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Rows surviving each stage of corpus building, in one pass over the comments.

    ``corpus_rows`` counts joined pairs (a thread listed twice doubles its
    comments) and ``unmatched_rows`` counts kept rows that find no thread.
    Thread multiplicities are aggregated first, so the join is against one row
    per thread id and the comments are read once.
    """
    mult = submissions.groupBy(F.col("id").alias("__thread")).agg(F.count(F.lit(1)).alias("__copies"))
    c = comments.select(
        kept_by_text_filters(F.col("body")).alias("__kept"),
        thread_key().alias("__thread"),
    )
    j = c.join(mult, "__thread", "left")
    return j.agg(
        F.count(F.lit(1)).alias("comment_rows"),
        F.sum(F.when(F.col("__kept"), 1).otherwise(0)).cast("bigint").alias("kept_rows"),
        F.coalesce(F.sum(F.when(F.col("__kept"), F.col("__copies"))), F.lit(0)).cast("bigint").alias("corpus_rows"),
        F.sum(F.when(F.col("__kept") & F.col("__copies").isNull(), 1).otherwise(0)).cast("bigint").alias("unmatched_rows"),
    )


def orphan_comments(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Comments the thread join loses, per link id (NULL link id is one group)."""
    threads = submissions.select(F.col("id").alias("__thread")).distinct()
    c = comments.select("link_id", "id", thread_key().alias("__thread"))
    lost = c.join(threads, "__thread", "left_anti")
    return lost.groupBy("link_id").agg(
        F.count(F.lit(1)).alias("comment_rows"),
        F.countDistinct("id").alias("distinct_ids"),
    )


def quote_sarcasm_flags(comments: DataFrame, distinct_rows: bool = True) -> DataFrame:
    """``is_quote`` and ``is_sarcasm`` per comment version (NULL for a NULL body)."""
    base = comments.select("id", "retrieved_at", "body")
    if distinct_rows:
        base = base.dropDuplicates(["id", "retrieved_at"])
    return base.select("id", "retrieved_at", is_quote("body").alias("is_quote"),
                       is_sarcasm("body").alias("is_sarcasm"))

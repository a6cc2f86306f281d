"""How a day's report changed while late and re-crawled comments came in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stancekit.functions.filters import kept_by_text_filters
from stancekit.functions.scalar import epoch_day
from stancekit.operators.corpus import thread_key


def daily_rate_revisions(scored: DataFrame, submissions: DataFrame) -> DataFrame:
    """(date, as_of, comment_rows, Positive, Negative): each day's rates as they stood at the end of each crawl day.

    ``scored`` holds all crawled comment versions with their flags ``pos`` and ``neg``. A version counts from its crawl day
    until the next version's, so it adds to the sums on the one and takes off on the other; running totals of these changes
    are the reports, without recomputing any.
    """
    as_of = F.date_format(F.date_from_unix_date(F.floor(F.unix_seconds("retrieved_at") / 86400).cast("int")), "yyyy-MM-dd")
    versions = scored.select(
        "id", "retrieved_at", epoch_day("created_utc").alias("date"), as_of.alias("as_of"), thread_key().alias("thread"),
        F.coalesce(kept_by_text_filters(F.col("body")), F.lit(False)).alias("kept"), "pos", "neg")
    last = versions.groupBy("id", "as_of").agg(F.max_by(F.struct("date", "thread", "kept", "pos", "neg"), "retrieved_at").alias("v"))
    next_day = F.lead("as_of").over(Window.partitionBy("id").orderBy("as_of"))
    spans = last.select("id", "as_of", "v.*", next_day.alias("until")).filter("kept").join(
        submissions.select(F.col("id").alias("thread")).distinct(), "thread", "left_semi")
    changes = spans.select("date", "pos", "neg", F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("as_of")), F.struct(F.lit(-1).alias("sign"), F.col("until").alias("as_of")))).alias("c"))
    # Days on which a crawl saw comments of a date are reported, whether or not anything changed.
    sums = changes.filter("c.as_of IS NOT NULL").select(
        "date", "c.as_of", "c.sign", (F.col("c.sign") * F.col("pos")).alias("pos"), (F.col("c.sign") * F.col("neg")).alias("neg"),
        F.lit(False).alias("seen")).union(
        versions.select("date", "as_of", F.lit(0), F.lit(0), F.lit(0), F.lit(True))).groupBy("date", "as_of").agg(
        F.sum("sign").alias("sign"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.max("seen").alias("seen"))
    so_far = Window.partitionBy("date").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    totals = sums.select("date", "as_of", "seen", *[F.sum(c).over(so_far).alias(c) for c in ("sign", "pos", "neg")])
    rows = F.when(F.col("sign") > 0, F.col("sign"))
    return totals.filter("seen").select("date", "as_of", F.col("sign").alias("comment_rows"),
                                        (F.col("pos") / rows).alias("Positive"), (F.col("neg") / rows).alias("Negative"))

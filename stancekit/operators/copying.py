"""Groups of accounts that post the same text at nearly the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stancekit.functions.text import clean_text
from stancekit.operators.components import connected_components
from stancekit.sources.files import settled

MIN_WORDS = 5
SECONDS = 3600


def _two(time: str, place: str, name: str) -> Column:
    """The authors at the first two places, with their times."""
    return F.collect_list(F.when(F.col(place) <= 2, F.struct(F.col(time).alias("time"), "author"))).alias(name)


def _ends(posts: DataFrame) -> DataFrame:
    """The two authors who posted a text first, and the two who posted it last, per text and span of time."""
    by_author = posts.groupBy("text", "span", "author").agg(F.min("created_utc").alias("first"), F.max("created_utc").alias("last"))
    span = Window.partitionBy("text", "span")
    placed = by_author.withColumn("from_start", F.row_number().over(span.orderBy("first", "author"))).withColumn(
        "from_end", F.row_number().over(span.orderBy(F.desc("last"), "author")))
    return placed.filter("from_start <= 2 OR from_end <= 2").groupBy("text", "span").agg(
        _two("first", "from_start", "earliest"), _two("last", "from_end", "latest"))


def copying_author_groups(comments: DataFrame, min_words: int = MIN_WORDS, seconds: int = SECONDS) -> DataFrame:
    """(author, group_id, group_authors, copied_comments) for authors whose comments match another author's.

    ``comments`` has one row per comment. Comments match when their cleaned words are equal, their authors differ and at
    most ``seconds`` lie between them. Time is cut into spans of that length: all comments of a text in one span match each
    other, and a comment matches one in the next span if it matches the earliest there by another author. Each span thus
    needs to be known by two authors at either end only, however many posted.

    Comments are cleaned once. Only texts that more than one author posted go on.
    """
    known = comments.filter("author IS NOT NULL AND author <> '[deleted]'")
    words = clean_text(known, "body", keep=["id", "author", "created_utc"])
    long_enough = F.size(F.split("unigrams", " ")) >= min_words
    # Short texts go only after this step: a filter before it would clean every comment a second time.
    posts = settled(words.select("author", "created_utc", F.when(long_enough, F.md5("unigrams")).alias("text"),
                                 F.floor(F.col("created_utc") / seconds).alias("span"))).filter("text IS NOT NULL")
    shared = posts.groupBy("text").agg(F.min("author").alias("a"), F.max("author").alias("b")).filter("a <> b").select("text")
    posts = settled(posts.join(shared, "text", "left_semi"))
    ends = settled(_ends(posts))
    before = ends.select("text", (F.col("span") + 1).alias("span"), F.col("latest").alias("before"))
    after = ends.select("text", (F.col("span") - 1).alias("span"), F.col("earliest").alias("after"))
    around = ends.join(before, ["text", "span"], "left").join(after, ["text", "span"], "left").filter(
        "size(earliest) > 1 OR before IS NOT NULL OR after IS NOT NULL")

    def matching(found: str) -> Column:
        near = F.filter(found, lambda x: (x["author"] != F.col("author")) & (F.abs(x["time"] - F.col("created_utc")) <= seconds))
        return F.coalesce(F.transform(near, lambda x: x["author"]), F.array().cast("array<string>"))

    partners = F.concat(*map(matching, ("earliest", "before", "after")))
    matched = settled(posts.join(around, ["text", "span"]).select("author", partners.alias("partners")).filter("size(partners) > 0"))
    counts = matched.groupBy("author").agg(F.count("*").alias("copied_comments"))
    groups = connected_components(matched.select(F.col("author").alias("a"), F.explode("partners").alias("b")).distinct())
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_authors"))
    return counts.join(groups, F.col("author") == F.col("node")).join(sizes, "component").select(
        "author", F.col("component").alias("group_id"), "group_authors", "copied_comments")

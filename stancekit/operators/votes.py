"""Quality of hand labels: how labellers agree, and one label per comment from all their votes.

A labeller's latest vote on a comment counts. Only the exact values '1', '0'
and '-1' are votes; anything else is unusable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancekit.sources.files import settled

TARGETS = {"dem": "labeldem", "gop": "labelgop", "djt": "labeldjt"}
# In the order in which they win ties.
VALUES = ["0", "1", "-1"]
TIE = 1e-9


def latest_votes(label_votes: DataFrame) -> DataFrame:
    """(Input_id, labeller, target, value) for every labeller's latest word on a comment; unusable values are NULL."""
    latest = label_votes.groupBy("Input_id", "labeller").agg(F.max_by(F.struct(*TARGETS.values()), "labelled_at").alias("vote"))
    each = F.explode(F.array(*[F.struct(F.lit(t).alias("target"), F.col(f"vote.{c}").alias("value")) for t, c in TARGETS.items()]))
    return latest.select("Input_id", "labeller", each.alias("v")).select(
        "Input_id", "labeller", "v.target", F.when(F.col("v.value").isin(VALUES), F.col("v.value")).alias("value"))


def labeller_quality(label_votes: DataFrame) -> DataFrame:
    """Per labeller and target: usable votes, and how often they equal other labellers' votes, next to chance.

    A comment's votes are counted by value, so agreement needs no pairs of labellers.
    """
    votes = latest_votes(label_votes)
    cast = votes.groupBy("Input_id", "target").agg(*[F.count_if(F.col("value") == v).alias(f"all {v}") for v in VALUES])
    # How many others voted each value on the same comment.
    others = {v: F.col(f"all {v}") - (F.col("value") == v).cast("long") for v in VALUES}
    met = F.when(F.col("value").isNotNull(), sum(others.values(), F.lit(0)))
    same = sum((F.when(F.col("value") == v, n).otherwise(0) for v, n in others.items()), F.lit(0))
    sums = votes.join(cast, ["Input_id", "target"]).groupBy("labeller", "target").agg(
        F.count("value").alias("votes"), F.count_if(F.col("value").isNull()).alias("unusable"),
        F.coalesce(F.sum(met), F.lit(0)).alias("pairs"), F.sum(same).alias("equal"),
        *[F.sum(F.when(F.col("value") == v, met).otherwise(0)).alias(f"own {v}") for v in VALUES],
        *[F.sum(F.when(F.col("value").isNotNull(), n).otherwise(0)).alias(f"other {v}") for v, n in others.items()])
    pairs = F.when(F.col("pairs") > 0, F.col("pairs"))
    chance = sum((F.col(f"own {v}") / pairs * (F.col(f"other {v}") / pairs) for v in VALUES), F.lit(0.0))
    return sums.select("labeller", "target", "votes", "unusable", "pairs", (F.col("equal") / pairs).alias("agreement"), chance.alias("chance"))


def _shares(weights: Column) -> Column:
    """An array's entries scaled to sum to 1."""
    total = F.aggregate(weights, F.lit(0.0), lambda a, x: a + x)
    return F.transform(weights, lambda x: x / total)


def _round(items: DataFrame) -> DataFrame:
    """Estimate each labeller's errors from the comments' classes, then the classes from the labellers' errors."""
    cast = items.select("Input_id", "target", "q", F.explode("cast").alias("vote")).select("Input_id", "target", "q", "vote.*")
    classes = range(len(VALUES))
    seen = cast.groupBy("target", "labeller", "value").agg(*[F.sum(F.col("q")[c]).alias(f"q{c}") for c in classes])
    whole = seen.groupBy("target", "labeller").agg(*[F.sum(f"q{c}").alias(f"all{c}") for c in classes])
    errors = seen.join(whole, ["target", "labeller"]).select(
        "target", "labeller", "value",
        F.array(*[F.log((1 + F.col(f"q{c}")) / (len(VALUES) + F.col(f"all{c}"))) for c in classes]).alias("fit"))
    prior = items.groupBy("target").agg(F.array(*[F.log(F.avg(F.col("q")[c])) for c in classes]).alias("prior"))
    fitted = cast.join(errors, ["target", "labeller", "value"]).groupBy("Input_id", "target").agg(
        F.collect_list(F.struct("labeller", "value")).alias("cast"), F.array(*[F.sum(F.col("fit")[c]) for c in classes]).alias("fit"))
    # A class that no comment may have has no logarithm; it stays impossible.
    score = F.zip_with("prior", "fit", lambda a, b: F.coalesce(a + b, F.lit(float("-inf"))))
    # The greatest score is taken off first: products of many votes would vanish.
    return fitted.join(prior, "target").withColumn("score", score).select(
        "Input_id", "target", "cast", _shares(F.transform("score", lambda x: F.exp(x - F.array_max("score")))).alias("q"))


def consensus_labels(label_votes: DataFrame, rounds: int = 20) -> DataFrame:
    """(Input_id, target, votes, label, confidence): the likeliest class of each comment, given how labellers err.

    Classes start as the shares of a comment's votes. Each round learns how often every labeller votes what on comments
    of each class, and weighs the votes by that.
    """
    votes = latest_votes(label_votes).filter("value IS NOT NULL")
    shares = F.array(*[F.avg((F.col("value") == v).cast("double")) for v in VALUES])
    items = settled(votes.groupBy("Input_id", "target").agg(
        F.collect_list(F.struct("labeller", "value")).alias("cast"), shares.alias("q")), "consensus")
    for _ in range(rounds):
        items = settled(_round(items), "consensus")
    best = F.array_position(F.transform("q", lambda x: x >= F.array_max("q") - TIE), True).cast("int")
    return items.select("Input_id", "target", F.size("cast").cast("long").alias("votes"),
                        F.element_at(F.array(*map(F.lit, VALUES)), best).alias("label"), F.element_at("q", best).alias("confidence"))


def as_label_table(consensus: DataFrame) -> DataFrame:
    """One row per comment with a column per target, as training reads hand labels; targets without votes are NULL."""
    return consensus.groupBy("Input_id").agg(
        *[F.max(F.when(F.col("target") == t, F.col("label"))).alias(c) for t, c in TARGETS.items()])

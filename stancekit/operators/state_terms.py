"""Terms that set one group's comments apart from all others'."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stancekit.operators.rates import keep_states


def distinctive_state_terms(corpus: DataFrame, top: int = 20, prior: float = 1000.0) -> DataFrame:
    """(state, rank, term, occurrences, z): per state, the terms used more than in all other states.

    z is the difference of the term's log odds in the state and elsewhere, over its standard error. Both sides start from
    ``prior`` occurrences of the overall mix of terms, so that rare terms don't lead by chance.
    """
    used = keep_states(corpus).select(F.col("author_flair_text").alias("state"), F.explode_outer("terms").alias("term")).filter("term <> ''")
    counts = used.groupBy("state", "term").agg(F.count("*").alias("y"))
    by_term = counts.groupBy("term").agg(F.sum("y").alias("term_all"))
    by_state = counts.groupBy("state").agg(F.sum("y").alias("n"))
    everything = by_state.agg(F.sum("n")).first()[0] or 1
    table = counts.join(by_term, "term").join(F.broadcast(by_state), "state")
    elsewhere, rest = F.col("term_all") - F.col("y"), everything - F.col("n")
    a = prior * F.col("term_all") / everything
    odds = lambda y, n: F.log(F.try_divide(y + a, n + prior - y - a))
    z = (odds(F.col("y"), F.col("n")) - odds(elsewhere, rest)) / F.sqrt(1 / (F.col("y") + a) + 1 / (elsewhere + a))
    order = Window.partitionBy("state").orderBy(F.desc("z"), "term")
    return table.withColumn("z", z).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select(
        "state", "rank", "term", F.col("y").alias("occurrences"), "z")
